"""Readers: data-folder tables, landed CSV files, the trip lake."""
