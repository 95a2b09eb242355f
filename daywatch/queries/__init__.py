"""Entry points for every job and analysis. Each takes `(spark, data_dir)` and returns its main table.

`data_dir` contains the input tables under their standard names. Queries write any output to a
new folder under `spark.checkpoint.dir`; to set the paths explicitly, call the job in `daywatch.plans`
or `daywatch.streaming` directly.
"""
