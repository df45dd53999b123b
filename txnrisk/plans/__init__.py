"""The jobs: each public function takes ``(spark, data_dir)`` (plus optional
parameters) and returns a DataFrame.  ``data_dir`` holds one Parquet file per
input table, named after the table."""
