"""Job definitions: functions that take a SparkSession and a data directory, read input tables and return a DataFrame.

Jobs that write tables accept an `output_dir`, which defaults to a new directory under the cluster's
`spark.checkpoint.dir`. The `sql` directory contains plain SQL equivalents of most jobs.
"""
