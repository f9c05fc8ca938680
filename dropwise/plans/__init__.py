"""End-to-end runs of the jobs over recorded deliveries.

Each plan takes `(spark, data_dir)`, replays the recorded tables in `data_dir` into its job, runs the job to
completion and returns its output. The `*_SQL` constants are the equivalent DuckDB queries.
"""
