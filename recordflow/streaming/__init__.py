"""Incremental jobs that follow delivered files and export batches as they land."""
