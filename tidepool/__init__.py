"""tidepool: message-stream analytics on Spark DataFrames and Structured Streaming.

The same operators run over a landed topic log (Parquet tables with the Kafka
envelope columns) and over a live stream. Sub-packages:

- ``sources``   reading topic logs, landed files and the schema catalog
- ``functions`` column-level helpers: JSON typing, tokens, keywords, Avro bytes
- ``operators`` DataFrame -> DataFrame jobs: posts, counts, windows, events, offsets
- ``streaming`` stateful streaming jobs, checkpoints and idempotent sinks
- ``plans``     the end-to-end jobs that compose the operators
"""

__all__ = ["session", "schemas"]
