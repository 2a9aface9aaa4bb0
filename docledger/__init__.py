"""docledger: PySpark jobs for sales documents and a parent/child budget ledger.

``docledger.jobs`` runs each job from a folder of stored tables; the
subpackages hold the pieces: ``sources`` (scans, writes, document shredding),
``functions`` (column expressions), ``operators`` (lookups, aggregates, checks,
guards, change groups, ordered admission), ``plans`` (reports, rendering,
ingest, snapshots, incremental jobs) and ``streaming``.
"""
