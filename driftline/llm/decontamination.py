"""Detect and remove benchmark contamination in training documents using only built-in Spark functions.

Text is split into words on non-alphanumeric ASCII characters, and ASCII letters are lowercased. The benchmark's word
n-gram hashes are broadcast and probed with every sliding window of every document during the scan. Matches are then
verified against the words to rule out hash collisions. Only matches and one row per document are shuffled.

Short items need shorter windows. These are generated only where a prefix index matches, which adds one probe per word
regardless of the number of distinct lengths. If the benchmark is too large to broadcast, a size-bounded Bloom filter
of its hashes is broadcast instead. Only windows that pass it are shuffled for verification, with hot keys salted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.execution import materialize, materialize_with_metrics, stored
from driftline.llm.bloom import BloomFilter
from driftline.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    with_document_key,
    lower_ascii,
    unpack_row,
)
from driftline.operators.joins import join_dimension, salted_join

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ROW_OVERHEAD_BYTES = 96
# Prefixes are hashed into this many buckets, which bounds the size of the prefix index (about 100 bytes per bucket).
_PREFIX_BUCKETS = 1 << 18


@dataclass(frozen=True)
class BenchmarkIndex:
    """An index of a benchmark's distinct n-grams, with their hashes, item IDs and widths in words.

    If there are multiple widths, ``openings`` maps the prefix bucket of each shorter n-gram to its candidate widths.
    ``bloom`` is a Bloom filter of the hashes, set only if the n-grams are too large to broadcast.
    """

    grams: DataFrame
    widths: tuple[int, ...]
    openings: DataFrame | None = None
    bloom: BloomFilter | None = None

    def windows(self, tokenized: DataFrame) -> DataFrame:
        """Generate candidate (``start``, ``width``) windows over ``words``. Every start includes the maximum width."""
        min_width = self.widths[0]
        max_width = F.lit(self.widths[-1])
        starts = tokenized.select(
            "*", F.explode(_window_starts(min_width)).alias("start")
        )
        if self.openings is None:
            return starts.withColumn("width", max_width)
        with_prefix = starts.withColumn(
            "opening", _prefix_bucket(F.col("start"), min_width)
        )
        widths = F.coalesce("widths", F.array(max_width))
        return with_prefix.join(
            F.broadcast(self.openings), "opening", "left"
        ).withColumn("width", F.explode(widths))

    def matches(self, windows: DataFrame, always: Column) -> DataFrame:
        """Join ``windows`` to the n-grams on ``hash``, keeping unmatched rows only where ``always`` is true."""
        if self.bloom is None:
            joined = windows.join(F.broadcast(self.grams), "hash", "left")
        else:
            candidates = stored(
                self.bloom.probe(windows)
                .filter(always | F.col("suspect"))
                .drop("suspect")
            )
            joined = salted_join(candidates, self.grams, ["hash"], "left")
        return joined.filter(always | F.col("gram").isNotNull())


def index_benchmark(
    items: DataFrame, ngram_size: int = 13, max_broadcast_bytes: int = 64 << 20
) -> BenchmarkIndex:
    """Index the n-grams of ``ngram_size`` words in the ``text`` of each ``item_id``.

    A shorter item yields a single n-gram, and an item without words yields none. Rows with the same ID form one item.
    Items with a null ID are matched but never listed in the results. The index is broadcast if its measured size fits
    in ``max_broadcast_bytes``. Otherwise only a Bloom filter within that limit is broadcast, with identical results.
    """
    tokenized = items.select("item_id", _split_words().alias("words")).filter(
        F.size("words") > 0
    )
    windows = tokenized.select(
        "*", F.explode(_window_starts(ngram_size)).alias("start")
    )
    windows = windows.select(
        "item_id", F.slice("words", F.col("start") + 1, ngram_size).alias("words")
    )
    distinct_ngrams = windows.groupBy("words").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    ngrams, metrics = materialize_with_metrics(
        distinct_ngrams.select(
            F.xxhash64("words").alias("hash"),
            F.array_join("words", " ").alias("gram"),
            F.size("words").alias("gram_width"),
            "items",
        ),
        size=F.sum(
            F.octet_length("gram")
            + 4 * F.octet_length(F.col("items").cast("string"))
            + _ROW_OVERHEAD_BYTES
        ),
        count=F.count("*"),
        widths=F.array_join(F.collect_set("gram_width").cast("array<string>"), " "),
    )
    can_broadcast = (metrics["size"] or 0) <= max_broadcast_bytes
    widths = sorted(map(int, metrics["widths"].split())) or [ngram_size]
    bloom = (
        None
        if can_broadcast
        else BloomFilter.of(ngrams, metrics["count"], max_broadcast_bytes)
    )
    return BenchmarkIndex(
        ngrams,
        tuple(widths),
        _build_prefix_index(ngrams, widths) if len(widths) > 1 else None,
        bloom,
    )


def detect_contamination(
    docs: DataFrame, index: BenchmarkIndex, threshold_denominator: int = 20
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` for every input row.

    ``hit_words`` lists the zero-based positions of words covered by a benchmark n-gram, and ``item_ids`` lists the items
    containing those n-grams. Both are sorted. A document is contaminated if it has matches that cover at least
    ``1 / threshold_denominator`` of its words. Null or empty text has no words, and long text is never truncated.
    Duplicate rows and rows with a null ID each get their own result. Other columns are ignored. An empty benchmark
    matches nothing, and empty input returns no rows.
    """
    matches = _find_benchmark_matches(docs, index, threshold_denominator).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return matches.select("doc_id", "n_words", "hit_words", "item_ids", "contaminated")


def drop_contaminated(
    docs: DataFrame, index: BenchmarkIndex, threshold_denominator: int = 20
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        _find_benchmark_matches(docs, index, threshold_denominator)
        .filter("contaminated")
        .select(*DOCUMENT_KEY)
    )
    return join_dimension(
        with_document_key(docs), contaminated_keys, DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def remove_benchmark_spans(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and other columns."""
    matches = (
        _find_benchmark_matches(docs, index, 1)
        .filter(F.size("hit_words") > 0)
        .select(*DOCUMENT_KEY, "hit_words")
    )
    text = F.when(F.col("hit_words").isNotNull(), F.col("row.text"))
    segments = F.regexp_extract_all(
        text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    joined = join_dimension(
        with_document_key(docs), matches, DOCUMENT_KEY, "left"
    ).withColumn("units", segments)
    unmatched_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("units") - 1), "hit_words"
    )
    clean_text = F.array_join(
        F.transform(unmatched_positions, lambda pos: F.get("units", pos)), ""
    )
    return unpack_row(
        joined,
        text=F.coalesce(
            F.concat(F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0), clean_text),
            "row.text",
        ),
    )


def _find_benchmark_matches(
    docs: DataFrame, index: BenchmarkIndex, threshold_denominator: int
) -> DataFrame:
    """Aggregate benchmark matches per distinct document, with its input row count in ``copies``."""
    start = F.col("start")
    max_width = index.widths[-1]
    windows = index.windows(
        docs.select(*document_key(), "doc_id", _split_words().alias("words"))
    )
    is_max_width = F.col("width") == max_width
    window = F.slice("words", start + 1, F.col("width"))
    doc_cols = [*DOCUMENT_KEY, "doc_id", "n_words"]
    probes = windows.withColumn("n_words", F.size("words").cast("long")).select(
        *doc_cols,
        "start",
        "width",
        F.when(is_max_width, _ngram_hash(start, max_width))
        .otherwise(F.xxhash64(window))
        .alias("hash"),
        F.array_join(window, " ").alias("window"),
    )
    # Always keep each row's first window to avoid a second scan for documents without matches.
    is_first = (start == 0) & is_max_width
    is_exact_match = F.col("window") == F.col("gram")
    matches = index.matches(probes, always=is_first).select(
        *doc_cols,
        is_first.alias("is_first"),
        F.when(
            is_exact_match,
            F.struct("start", (start + F.col("gram_width") - 1).alias("last")),
        ).alias("span"),
        F.when(is_exact_match, F.col("items")).alias("items"),
    )
    positions = F.transform(
        F.collect_set("span"), lambda span: F.sequence(span["start"], span["last"])
    )
    doc_matches = matches.groupBy(*doc_cols).agg(
        F.count_if("is_first").alias("copies"),
        _sorted_union(positions).alias("hit_words"),
        _sorted_union(F.collect_set("items")).alias("item_ids"),
    )
    n_hit = F.size("hit_words").cast("long")
    return doc_matches.withColumn(
        "contaminated",
        (n_hit > 0) & (n_hit * threshold_denominator >= F.col("n_words")),
    )


def _build_prefix_index(ngrams: DataFrame, widths: list[int]) -> DataFrame:
    short_ngrams = ngrams.filter(F.col("gram_width") < widths[-1]).withColumn(
        "words", F.split("gram", " ")
    )
    candidate_widths = F.array_append(F.collect_set("gram_width"), widths[-1]).alias(
        "widths"
    )
    return materialize(
        short_ngrams.groupBy(_prefix_bucket(F.lit(0), widths[0]).alias("opening")).agg(
            candidate_widths
        )
    )


def _prefix_bucket(start: Column, width: int) -> Column:
    return F.pmod(_ngram_hash(start, width), F.lit(_PREFIX_BUCKETS))


def _ngram_hash(start: Column, width: int) -> Column:
    """Hash ``width`` elements of ``words`` from ``start``. Equivalent to hashing the array slice, but avoids a copy."""
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(width)))


def _split_words() -> Column:
    return F.filter(
        F.split(lower_ascii(F.coalesce("text", F.lit(""))), f"[{_SEPARATORS}]+"),
        lambda word: word != "",
    )


def _window_starts(width: int) -> Column:
    """Return the sliding window start positions in ``words``. Fewer than ``width`` words yield one short window."""
    return F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
