"""Compute course progress per school from raw student and lesson documents."""
