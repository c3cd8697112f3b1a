"""marquee: cleaning, consolidating and migrating ticket-sales records with PySpark.

The package is a library of DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), the migration
stages and reports built from them (``plans``) and Structured Streaming jobs
(``streaming``).  Every function takes and returns DataFrames and leaves the
physical plan to Catalyst and adaptive query execution.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
