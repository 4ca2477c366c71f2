"""Queries that run each corpus operator on the tables in a data directory, using production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.class_lm import fit_class_model, score_documents
from driftline.llm.decontamination import detect_contamination, index_benchmark
from driftline.llm.language import fit_language_model, identify_language
from driftline.llm.packing import pack_sequences
from driftline.llm.quality import fit_quality_model, score_quality
from driftline.llm.repeats import remove_duplicate_substrings
from driftline.llm.search import quantize, top_inner_products
from driftline.llm.simhash import find_near_duplicate_groups
from driftline.llm.tokens import tokenize_and_split
from driftline.llm.toxicity import fit_toxicity_model, tag_toxicity
from driftline.llm.urls import (
    ALLOW,
    BLOCK,
    fit_url_filter,
    classify_urls,
    load_seed_labels,
)

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(num_folds: int = 5, fold: int = 0) -> Column:
    """Flag documents held out from training, based on the CRC32 of ``doc_id``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``doc_id`` and ``label_col`` (as ``label``) from the ``labels`` table, excluding held-out documents."""
    return (
        read(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training on 80% of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, load_training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).select("doc_id", held_out(), "score", "predicted")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under class-bigram and unigram models trained on 6/7 of the corpus."""
    docs = read(spark, data_dir, "documents")
    model = fit_class_model(docs.filter(~held_out(7, 2)))
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out(7, 2),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier substrings of 100+ bytes, with a digest of the remainder."""
    zero = F.lit(0).cast("long")
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, training on 80% of the documents."""
    docs = read(spark, data_dir, "documents")
    predictions = identify_language(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic spans, training on 80% of the labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, load_training_labels(spark, data_dir, "toxic"))
    return tag_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted", "spans"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, with a digest of the matched item ids."""
    contamination = detect_contamination(
        read(spark, data_dir, "documents"),
        index_benchmark(read(spark, data_dir, "benchmark")),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4,096-token sequences and return the position of each piece."""
    return sequence_layout(read(spark, data_dir, "documents"), tokenizer_dir)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing token ids with a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT, word_by_word=True
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, with components quantized to steps of 1/64."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, 20)


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule, falling back to the classifier.

    The classifier is trained on ``labelled_urls`` (columns ``url`` and ``verdict``), which defaults to the seed labels.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_filter(
        load_seed_labels(spark) if labelled_urls is None else labelled_urls
    )
    return classify_urls(pages, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )
