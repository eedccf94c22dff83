"""DataFrame operators: ingest, joins, co-groups, aggregates, conforming, dedup."""
