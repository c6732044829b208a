"""Project tracking: the Gantt chart task table and roll-ups over the issue graph."""
