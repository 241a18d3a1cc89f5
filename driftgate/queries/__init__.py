"""Built-in reports over a directory of stacked snapshot tables or any other ``Source``.

Each report takes a Spark session and the input data and returns a DataFrame. Reports that write
output use the given directory, or a new one under ``spark.checkpoint.dir``. Reports with exact
results have an independent DuckDB reference query in ``sql/<name>.sql``.
"""
