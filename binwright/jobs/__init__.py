"""Ready-to-run jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

The input directory contains ``NAME.parquet`` files or directories: ``coverage_runs`` (the run history),
``sweep_runs`` (a history with numbered seeds), ``run_files`` (exported text files), ``run_feed`` (recent runs)
and ``report_requests``. Jobs that write output also accept an ``output_dir``. If it is omitted, they write
to a new temporary directory that exists for the lifetime of the Spark application.

``sql/`` contains reference queries for jobs whose results can be expressed exactly in SQL.
"""
