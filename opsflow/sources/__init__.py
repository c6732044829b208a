"""Readers for Parquet tables, JSON files, saved responses, workbooks, databases and reports."""
