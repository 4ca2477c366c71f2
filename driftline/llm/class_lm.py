"""Document scoring with a class-based bigram model (Brown et al., 1992).

The probability of a token is P(class | previous class) * P(token | class).

Classes are learned by exchange clustering in two steps, both using counts from the full corpus. First, the most
frequent words and suffix buckets of all other words are reassigned one at a time until convergence, using a fixed-size
bigram matrix. Then each remaining word that meets a minimum count is reassigned independently, in parallel across the
cluster (Uszkoreit and Brants, 2008). All other words, including unseen ones, use the class of their suffix bucket.

During scoring, frequent words are looked up within each task and never shuffled. Rare word counts come from a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.execution import stored
from driftline.llm.arrays import reduce_segments
from driftline.llm.columns import apply_text_kernel
from driftline.llm.exchange import (
    ParallelExchange,
    count_class_bigrams,
    exchange_classes,
)
from driftline.llm.lexicon import TOKENIZE_CHUNK_BYTES, Lexicon, Vocabulary, tokenize
from driftline.llm.texts import TextBatch
from driftline.session import get_shuffle_partitions

_MAX_UNKNOWN_COUNT = 0.5


@dataclass(frozen=True)
class WordClasses:
    """Class assignments for lexicon entries, with per-class transition probabilities and emission normalizers.

    A word seen ``n`` times has probability ``n / mass`` within its class. The mass is the class's token count plus
    a Good-Turing reserve for unknown words: the number of singletons (words seen once) in the class, plus one.
    """

    of_entry: np.ndarray
    transitions: np.ndarray
    mass: np.ndarray


@dataclass(frozen=True)
class ClassBigramModel:
    """Fitted model: the full vocabulary counts, the lexicon of frequent words sent to tasks, and the word classes."""

    vocabulary: Vocabulary
    lexicon: Lexicon
    classes: WordClasses

    @property
    def unknown_count(self) -> float:
        """Pseudocount for an unknown word: the reserved mass divided by Chao's estimate of unseen word types."""
        return min(
            (2 * self.vocabulary.seen(2) + 1) / (self.vocabulary.seen(1) + 1),
            _MAX_UNKNOWN_COUNT,
        )


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    first_words: int = 1024,
    ending_bits: int = 9,
    head_words: int = 200_000,
    min_exchange_count: int = 3,
) -> ClassBigramModel:
    """Count all tokens and bigrams in the ``text`` column, and cluster the words into ``classes`` classes.

    The first step clusters ``first_words`` words and ``2**ending_bits`` suffix buckets. The second reassigns the other
    lexicon words seen at least ``min_exchange_count`` times. The driver collects at most ``head_words`` words and the
    first step's bigram matrix. Null text yields only the end token, and duplicate rows are each counted. With empty
    input, all words are unknown.
    """
    texts = docs.select("text")
    vocabulary = Vocabulary.of(docs)
    lexicon = vocabulary.lexicon(head_words, ending_bits)

    num_top_words = min(first_words + 1, len(lexicon.words))
    entry_to_unit = np.concatenate(
        [
            range(num_top_words),
            num_top_words + lexicon.ending_of(lexicon.words[num_top_words:]),
            num_top_words + np.arange(lexicon.endings),
        ]
    )
    unit_bigrams = _count_bigrams(
        texts, lexicon, entry_to_unit, num_top_words + lexicon.endings
    )
    unit_to_class = exchange_classes(unit_bigrams, classes)
    entry_to_class = unit_to_class[entry_to_unit]
    class_bigrams = count_class_bigrams(unit_bigrams, unit_to_class, classes)

    if candidates := range(
        num_top_words,
        num_top_words
        + np.count_nonzero(lexicon.counts[num_top_words:] >= min_exchange_count),
    ):
        entry_to_class = ParallelExchange(
            lexicon, entry_to_class, class_bigrams, candidates
        ).run(texts, get_shuffle_partitions(docs.sparkSession))
        class_bigrams = _count_bigrams(texts, lexicon, entry_to_class, classes)

    class_counts = class_bigrams.sum(axis=1)
    # Witten-Bell smoothing: classes with more distinct successors give more weight to the class unigram distribution.
    num_successors = np.maximum((class_bigrams > 0).sum(axis=1), 1)
    transitions = (
        class_bigrams
        + np.outer(num_successors, (class_counts + 1) / (class_counts + 1).sum())
    ) / (class_counts + num_successors)[:, None]
    # Treated as its own text, each singleton follows the boundary token, so row 0 counts the singletons per class.
    singletons_df = vocabulary.table.filter("count = 1").select(
        F.col("word").alias("text")
    )
    mass = (
        class_counts
        + _count_bigrams(singletons_df, lexicon, entry_to_class, classes)[0]
        + 1
    )
    return ClassBigramModel(
        vocabulary, lexicon, WordClasses(entry_to_class, transitions, mass)
    )


def score_documents(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the model's log10 probability of the full text. ``base_score`` is the same under a baseline unigram
    model with add-one smoothing and a single unknown word. Known tokens are those seen in training. Null or empty text
    yields only the end token. Duplicate rows and rows with a null id are each scored separately, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    schema = (
        "n_tokens long, n_known long, base double, score double, rare array<binary>"
    )
    kernel = partial(_score_texts, model.lexicon, model.classes)
    scored_df = apply_text_kernel(
        docs.select("doc_id", "text"), kernel, schema, chunk_bytes=TOKENIZE_CHUNK_BYTES
    )
    # Materialize so that the generated row ids cannot change on a task retry.
    indexed_df = stored(
        scored_df.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    count = F.col("count")
    vocabulary = model.vocabulary
    # Words outside the lexicon were rare in training. If one is frequent here, Spark splits the skewed join partition.
    rare_words_df = indexed_df.select("row", F.explode("rare").alias("word")).join(
        vocabulary.table, "word", "left"
    )
    rare_scores_df = rare_words_df.groupBy("row").agg(
        F.count(count).alias("rare_n_known"),
        F.sum(F.log10(count + 1)).alias("rare_base"),
        F.sum(F.log10(F.coalesce(count, F.lit(model.unknown_count)))).alias(
            "rare_score"
        ),
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in ("n_known", "base", "score")
    }
    log_unigram_mass = F.log10(F.lit(vocabulary.tokens + vocabulary.size + 1))
    return indexed_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        totals["n_known"].alias("n_known"),
        (totals["base"] - F.col("n_tokens") * log_unigram_mass).alias("base_score"),
        totals["score"].alias("score"),
        F.pow(10.0, -totals["score"] / F.col("n_tokens")).alias("perplexity"),
    )


def _count_bigrams(
    texts: DataFrame, lexicon: Lexicon, labels: np.ndarray, num_labels: int
) -> np.ndarray:
    """Return label bigram counts indexed by [previous, next], where ``labels`` gives each lexicon entry's label."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_labels * num_labels, np.int64)
        for prev_entries, next_entries in lexicon.bigrams(batches):
            np.add.at(
                counts, labels[prev_entries] * num_labels + labels[next_entries], 1
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch([nonzero_cells, counts[nonzero_cells]], ["cell", "count"])

    cell_counts = (
        texts.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(num_labels * num_labels)
    totals[cell_counts["cell"].to_numpy()] = cell_counts["sum(count)"].to_numpy()
    return totals.reshape(num_labels, num_labels)


def _score_texts(lexicon: Lexicon, classes: WordClasses, texts: TextBatch) -> list:
    """Return each text's token counts and partial scores from the lexicon, along with its out-of-lexicon words."""
    words, token_ids, offsets = tokenize(texts)
    entries = lexicon.entry_of(words)
    word_classes = classes.of_entry[entries]
    counts = np.pad(lexicon.counts, (0, lexicon.endings))[entries]
    token_classes = word_classes[token_ids]
    in_lexicon = (counts > 0)[token_ids]
    log_emissions = np.log10(np.maximum(counts, 1) / classes.mass[word_classes])
    scores = (
        np.log10(classes.transitions)[np.roll(token_classes, 1), token_classes]
        + log_emissions[token_ids]
    )
    terms = (in_lexicon.astype(np.int64), np.log10(counts + 1)[token_ids], scores)

    rare_positions = np.flatnonzero(~in_lexicon)
    rare_words = pa.ListArray.from_arrays(
        np.searchsorted(rare_positions, offsets).astype(np.int32),
        words.take(token_ids[rare_positions]),
    )
    return [
        np.diff(offsets),
        *(reduce_segments(np.add, term, offsets) for term in terms),
        rare_words,
    ]
