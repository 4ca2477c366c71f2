"""Batch jobs. Each is called as ``job(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a store or a directory of ``<table>.parquet`` files. Jobs that write output also accept
``store_dir``, which defaults to a new store in the cluster's shared directory. If a job adds to a table
that is missing from the store, the table is initialized with a copy from ``data_dir``.
"""
