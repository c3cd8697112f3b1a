"""Structured Streaming jobs over an arriving ticket export.

Sources are folders of Parquet files read with an explicit schema.  Every
sink is written from ``foreachBatch`` under ``batch_id={n}`` with overwrite,
so a micro-batch replayed after a restart replaces its own output instead of
duplicating it; together with the query's checkpointed source offsets this
gives exactly-once results.  Results are read back with ``read_*`` helpers.
"""
