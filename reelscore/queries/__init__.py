"""Predefined jobs that read a data directory and are run by name from the CLI.

Each job is a function `(spark, data_dir, *, options) -> DataFrame`. Jobs that write tables take an
`output` directory, which defaults to scratch space. A `..._SQL` constant next to a job is the
DuckDB reference query for its default options; the tests check the job's result against it.
"""
