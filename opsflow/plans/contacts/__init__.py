"""Contact sync: convert a flat export into size-limited batches of property lists for a CRM."""
