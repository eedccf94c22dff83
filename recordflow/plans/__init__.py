"""End-to-end jobs and reports over the raw input tables of a data folder."""
