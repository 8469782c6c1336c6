"""Reports and analyses, organized by subject.

Each comes in two forms: a parameterized DataFrame transformation, and an entry point that takes
`(spark, data_dir)` and runs it with default parameters on a folder of Parquet tables.
"""
