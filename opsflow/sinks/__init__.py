"""Writers for tables, databases, exports, named files and outboxes. They never delete paths."""
