"""tidewater: CSV ingestion, change data capture and lake loading on PySpark.

The package turns landed CSV files and archives into typed, keyed tables,
turns table captures into change events, encodes and decodes those events as
framed Avro or JSON topic records, streams mixed change topics into one lake
table per source with restart-safe writes, and rebuilds a table's current
state from its change log.  Every job is a DataFrame or Structured Streaming
plan; Python runs inside tasks only for Avro bodies and CSV/ZIP bytes.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
