"""Built-in queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write tables or models also take an `output_dir`. If it is omitted, they use a scratch directory that
exists until the application ends.
"""
