"""Reports and their text rendering, ingest and audits, snapshots and totals, incremental jobs."""
