"""Skew-aware many-to-one joins between fact and dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.execution import (
    estimate_size_bytes,
    materialize,
    materialize_with_metrics,
)
from driftline.session import broadcast_limit, segment_rows, get_shuffle_partitions

# Spark compares on-disk sizes with the broadcast threshold. In-memory rows can be larger by this factor.
_COMPRESSION_RATIO = 4
# Salted keys are hash-partitioned, so balancing the load takes several salts per task.
_SALTS_PER_TASK = 8


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a dimension with few rows per key; ``how`` must be an inner or left join type.

    The dimension is broadcast if its estimated size, or failing that its measured size, is within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled, with hot keys salted.
    """
    broadcast_threshold = broadcast_limit(fact_df.sparkSession)
    size_bytes = estimate_size_bytes(dim_df)
    if size_bytes > broadcast_threshold:
        dim_df, metrics = materialize_with_metrics(
            dim_df, size=F.sum(_estimate_row_bytes(dim_df))
        )
        size_bytes = (metrics["size"] or 0) / _COMPRESSION_RATIO
    if size_bytes <= broadcast_threshold:
        return fact_df.join(F.broadcast(dim_df), list(join_keys), how)
    return salted_join(fact_df, dim_df, list(join_keys), how)


def salted_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with hot keys salted, spreading their fact rows across tasks and replicating their dimension rows.

    With ``n`` tasks, only the ``n`` most frequent keys can need salting: any other has less than one task's share.
    The salt hashes a row's integer and timestamp columns, plus its input partition ID to separate identical
    rows. Unlike a random salt, it is deterministic across task retries.
    """
    spark = fact_df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    fanouts = fact_df.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / segment_rows(spark)).alias("_fanout")
    )
    hot_keys = F.broadcast(
        materialize(
            fanouts.filter("_fanout > 1")
            .orderBy(F.desc("_fanout"))
            .limit(num_partitions)
        )
    )
    fanout = F.least(
        F.coalesce("_fanout", F.lit(1)), F.lit(_SALTS_PER_TASK * num_partitions)
    ).cast("int")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, join_keys, "left")
            .withColumn("_salt", salt)
            .drop("_fanout")
        )

    hash_cols = [
        name
        for name, data_type in fact_df.dtypes
        if data_type in ("int", "bigint", "timestamp")
    ]
    salted_facts = with_salt(
        fact_df, F.pmod(F.hash(F.spark_partition_id(), *hash_cols), fanout)
    )
    replicated_dim = with_salt(dim_df, F.explode(F.sequence(F.lit(0), fanout - 1)))
    return salted_facts.join(replicated_dim, [*join_keys, "_salt"], how).drop("_salt")


def _estimate_row_bytes(df: DataFrame) -> Column:
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    array_sizes = (
        F.array_size(name)
        for name, data_type in df.dtypes
        if data_type.startswith("array")
    )
    return F.octet_length(F.concat_ws("", *string_cols)) + 8 * sum(
        array_sizes, len(df.columns) + 1
    )
