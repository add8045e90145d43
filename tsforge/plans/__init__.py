"""Jobs: each function takes ``(spark, data_dir)``, reads the tables of that
folder and returns its result as a DataFrame. Expected-result SQL (DuckDB dialect,
tables as views under their names) sits beside the jobs it describes."""
