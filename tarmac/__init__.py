"""tarmac: a PySpark library that turns landed CSV feeds into analytics-ready tables.

Layers:
  bronze  - append-only raw rows with lineage, ingested from landed CSV files
  silver  - cleaned rows checked by quality rules, merged into latest-state
            (type 1) or full-history (type 2) tables
  gold    - a star schema (one fact, three dimensions) and reports over it

Subpackages:
  functions  - column expressions (text tidying, strict parsing, money sums)
  operators  - DataFrame operators (quality rules, change capture, access, graph)
  sources    - reading landed files and versioned table folders
  streaming  - Structured Streaming jobs (ingestion, silver maintenance)
  plans      - the airline-bookings datasets and reports built from the above
"""

__version__ = "0.1.0"
