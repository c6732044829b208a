"""Cloud inventory: listings and tag reports from nested instance descriptions."""
