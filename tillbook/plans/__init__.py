"""Ready-to-run jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs only wire inputs, parameters and outputs to the rest of the library. Jobs that write output take
a `store` path, which defaults to a new directory under `spark.checkpoint.dir`. The `sql` directory
contains reference queries that define the expected results.
"""
