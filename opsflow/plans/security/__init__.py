"""Encryption of files, columns and stored PINs. Keys never appear in outputs, plans or logs."""
