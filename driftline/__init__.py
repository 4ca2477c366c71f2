"""Market-data ingestion and trend research on Spark.

Each layer builds on the ones before it:

* ``functions``: column expressions.
* ``operators``: DataFrame-to-DataFrame transformations.
* ``sources``: input folders, the store and databases.
* ``plans`` and ``streaming``: runnable jobs, called as ``job(spark, data_dir)``.

The optional ``llm`` package prepares text corpora. It depends on these layers, but none of them depends on it.
"""

__version__ = "0.1.0"
