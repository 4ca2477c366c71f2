"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Functions named ``with_...`` preserve all rows and add columns.
"""
