"""Structured Streaming jobs over the landing area.

The landing area receives one Parquet file of numbered lines
(``file_name, line_no, line, landed_at``) per landed NDJSON file.  A file
is the source's unit of progress: Spark's file source never splits it
across micro-batches and records every consumed file in the query's
checkpoint, so a stopped job resumes where it left off without losing or
repeating files.  Sinks are idempotent per micro-batch (outputs are
overwritten by micro-batch id, or written through Spark's exactly-once file
sink), so a micro-batch replayed after a crash leaves no duplicates.
"""
