"""Reports and jobs built from the operators and models.

Each subpackage has a `queries` module whose functions take a SparkSession and a data directory, run one
report or job with its default settings and return the result. Run this way, jobs write to a new directory
under `spark.checkpoint.dir`; call the job directly to choose the output path. A `.sql` file with the
same name defines the query's expected result in DuckDB SQL, and the tests compare the two.
"""
