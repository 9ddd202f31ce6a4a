"""termvault: ingest, version and query published terminology code lists on Spark.

Releases of health-insurance billing code lists arrive as workbooks whose sheets have been
decoded into a cell grid. termvault routes every sheet to its terminology table, finds each
sheet's header, maps its labels to canonical columns, normalizes and fingerprints every row,
stages each release as partitioned Parquet, and merges it idempotently into a serving store
of three tables (core terms plus drug and device attributes). Lookup, join, history and audit
queries run over the store as ordinary DataFrames.
"""

__version__ = "0.1.0"
