"""Readers: parquet tables of raw inputs and delivered text files."""
