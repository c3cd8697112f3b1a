"""Migration stages and reports, each a function of DataFrames.

``run.MigrationRun`` chains the stages, stages their outputs and resumes a
stopped run; the modules here hold the stage logic and, beside it, SQL that
states the same result for testing against an independent engine.
"""
