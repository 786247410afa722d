"""Structured Streaming jobs over extract files as they land.

Every job reads the extract folders as a file stream with the declared text
schema, types rows with the same rules as the batch table, keeps its progress
and state in a checkpoint under the shared location, and writes through an
exactly-once sink (file sink, or a new version of the result per micro-batch).
Run with `availableNow`, a job processes everything that has arrived and
stops; started again, it continues where it stopped.
"""
