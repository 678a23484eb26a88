"""Campaign queries and jobs. Each takes a SparkSession and a data directory and returns its main result.

Jobs also take an `output_dir` and publish all their tables there as one release (see `sources.releases`);
it defaults to a new directory under `spark.checkpoint.dir`. Where possible, a module `NAME_sql` provides
DuckDB reference queries that independently verify the results of the module `NAME`.
"""
