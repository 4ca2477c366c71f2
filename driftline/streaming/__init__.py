"""Streaming jobs that keep a store's tables up to date as Parquet files land in ``data_dir``.

They are called like batch jobs. Each processes all new files and returns its table read back from
storage. If ``every`` sets a trigger interval, such as ``"1 minute"``, the job keeps running instead.
``files_per_batch`` limits the size of a micro-batch. Checkpoints are kept in the store, so a job
restarted with the same ``store_dir`` resumes where it stopped.

State is kept in tables rather than in watermarked operators: a watermark is shared by all keys and
would drop the bars of a lagging instrument. Batch processing is idempotent, which makes restarts safe.
"""
