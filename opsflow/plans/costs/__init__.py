"""Flatten nested cloud billing responses into a cost ledger and build reports from it."""
