"""Built-in queries that run every job and report: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet`` and is never modified. Queries that write
data use a new lake in the shared directory. They run at the fixed reference time in ``inputs``, so
their results are reproducible. The ``sql`` directory has plain SQL equivalents for most of them.
"""
