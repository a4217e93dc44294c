"""canopy: catalogue-hierarchy enrichment and click-log reporting on Apache Spark.

The library turns two message topics (catalogue nodes and products, JSON bodies)
and a web click log into enriched product documents, hierarchy tables and
windowed traffic reports, in batch and with Structured Streaming.

Sub-packages:
  sources    readers and writers for topics, click logs and text outputs
  functions  column expressions (JSON message decoding, click-line parsing)
  operators  DataFrame -> DataFrame building blocks (decode, latest-per-key,
             hierarchy resolution, enrichment join, click aggregates)
  plans      end-to-end batch jobs and the named queries over a table folder
  streaming  Structured Streaming jobs with durable, replay-safe state
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
