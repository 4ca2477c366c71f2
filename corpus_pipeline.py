"""Five-stage pipeline from raw documents to the layout of packed training sequences.

Each stage is called as ``stage(spark, docs, sf_dir)`` on the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their
input columns, including extra ones, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.llm.columns import unpack_row
from driftline.llm.decontamination import drop_contaminated, index_benchmark
from driftline.llm.quality import drop_low_quality, fit_quality_model
from driftline.llm.queries import read, sequence_layout, load_training_labels
from driftline.llm.repeats import remove_duplicate_substrings
from driftline.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and drop the documents it rejects.

    Null text is treated as empty. Duplicate rows are either all kept or all dropped.
    """
    model = fit_quality_model(
        read(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir, "quality")
    )
    return drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the smallest id per near-duplicate cluster.

    Null and blank texts form a single cluster, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 100 bytes or more that occur earlier in the corpus, and update ``n_chars`` on changed rows.

    Documents whose entire text is removed are dropped. Those that were already null or empty pass through unchanged,
    and duplicate rows count as one occurrence.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.size("removed") == 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        )
    return unpack_row(
        deduped_df.filter(is_unchanged | (F.col("text") != "")), **updates
    )


def drop_benchmark_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark 13-grams.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, index_benchmark(read(spark, sf_dir, "benchmark")))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a position in a 4,096-token sequence. Null text yields only the end token."""
    return sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_documents),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
