"""Toxic span detection using a word-level linear-chain conditional random field (CRF).

The CRF is trained on token-level labels. When only document-level labels are available, token labels are first
inferred with a noisy-OR model that identifies the words explaining the toxic labels.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.arrays import (
    hash_to_buckets,
    distinct,
    mix64,
    lengths_to_offsets,
    reduce_segments,
    find_runs,
)
from driftline.llm.columns import apply_text_kernel
from driftline.llm.crf import LinearChainCRF, fit_crf
from driftline.llm.sampling import labelled_sample
from driftline.llm.texts import NOT_ALPHANUMERIC, TextBatch, WordSpans

_HASH_BITS, _CAUSE_BITS = 21, 23
_STEM_BYTES = 5
# Noisy-OR parameters for label inference: EM iterations, leak probability (a toxic label with no cause in the text),
# pseudocount of clean documents per word, and the minimum strength for labelling a word toxic.
_PASSES = 100
_LEAK = 1e-3
_CLEAN_CREDIT = 1.0
_TOXIC_STRENGTH = 0.3


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 6000, max_bytes: int = 16 << 20
) -> LinearChainCRF:
    """Train a CRF on the documents whose ``label`` in ``labels`` is 1 (toxic) or 0 (clean).

    Training uses a ``labelled_sample`` limited by ``max_rows`` and ``max_bytes``. If it has no toxic examples, the
    model tags nothing.
    """
    sample = labelled_sample(
        docs, labels.filter(F.col("label").isin(0, 1)), max_rows, max_bytes
    )
    batches = [_split_words(chunk) for chunk in sample.texts.chunks()]
    strengths = _fit_noisy_or(batches, sample.labels == 1)
    is_toxic_word = np.concatenate(
        [
            strengths[_word_and_stem_hashes(words)].sum(axis=0) >= _TOXIC_STRENGTH
            for words in batches
        ]
    )
    word_counts = np.concatenate([np.diff(words.offsets) for words in batches])
    return _fit_tagger(
        batches, is_toxic_word & np.repeat(sample.labels == 1, word_counts)
    )


def fit_toxic_spans(
    annotated: DataFrame, max_rows: int = 6000, max_bytes: int = 16 << 20
) -> LinearChainCRF:
    """Train a CRF on ``text`` and its toxic ``spans``, with ``start`` and ``end`` offsets as in ``tag_toxicity``.

    Training uses a ``labelled_sample`` limited by ``max_rows`` and ``max_bytes``. A word is toxic if it starts inside
    a span in any row with the same text. An empty span list marks a clean text. Null texts, null span lists and spans
    with null offsets are ignored.
    """
    labelled = annotated.select(
        "text", (F.array_size("spans") > 0).cast("int").alias("label")
    )
    texts = labelled_sample(labelled, None, max_rows, max_bytes).texts
    words = _split_words(texts)
    positions = words.owners << 32 | _byte_to_char_offsets(
        texts, words.starts, words.owners
    )
    num_started, num_ended = (
        np.searchsorted(np.sort(bounds), positions, "right")
        for bounds in _collect_span_boundaries(annotated, texts)
    )
    return _fit_tagger([words], num_started > num_ended)


def tag_toxicity(
    docs: DataFrame, model: LinearChainCRF, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, ``spans`` and ``predicted``, based on the marginal toxicity probability of each word in ``text``.

    ``score`` is the maximum marginal, so length does not inflate the score of a clean text. ``predicted`` is 1 when the
    score is at least ``threshold``. ``spans`` holds the runs of words at or above the threshold, each with zero-based
    ``start`` and ``end`` character offsets and its maximum marginal as ``score``. Texts that are null or have no words
    score 0. The score depends only on the full text, so duplicates score the same. Existing columns with these names
    are overwritten, and empty input yields empty output.
    """
    schema = "score double, spans array<struct<start: long, end: long, score: double>>"
    tagged = apply_text_kernel(docs, partial(_tag_texts, model, threshold), schema)
    return tagged.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _collect_span_boundaries(
    annotated: DataFrame, texts: TextBatch
) -> list[np.ndarray]:
    """Collect span start and end offsets for the sampled ``texts``, with the text index in the upper 32 bits.

    Only the longest span per start offset is collected, so the span count is bounded by the sample size in bytes.
    """
    sampled = annotated.sparkSession.createDataFrame(
        pa.table({"number": np.arange(len(texts)), "data": texts.to_arrow()})
    )
    docs = annotated.select(
        F.col("text").cast("binary").alias("data"),
        F.length("text").alias("size"),
        "spans",
    )
    spans = docs.join(F.broadcast(sampled), "data").select(
        "number", "size", F.explode("spans").alias("span")
    )
    valid_spans = spans.filter(
        "span.start < span.end AND span.start < size AND span.end > 0"
    )
    start = F.greatest("span.start", F.lit(0)).alias("start")
    end = F.max(F.least("span.end", "size")).alias("end")
    longest_spans = valid_spans.groupBy("number", start).agg(end).toArrow()
    return [
        longest_spans["number"].to_numpy() << 32 | longest_spans[column].to_numpy()
        for column in ("start", "end")
    ]


def _fit_noisy_or(batches: list[WordSpans], is_toxic: np.ndarray) -> np.ndarray:
    """Estimate the probability that each ``_word_and_stem_hashes`` feature alone makes a document toxic.

    The probabilities are fitted by expectation-maximization. A feature that only co-occurs with stronger ones is
    explained away, regardless of how often the document is duplicated.
    """
    batch_offsets = lengths_to_offsets([len(words.texts) for words in batches])
    pairs = [
        distinct((_word_and_stem_hashes(words) << 32 | offset + words.owners).ravel())
        for offset, words in zip(batch_offsets, batches)
    ]
    doc_indices, features = (
        np.concatenate(pairs).astype("<i8", copy=False).view("<u4").reshape(-1, 2).T
    )
    candidates, toxic_doc_counts = np.unique(
        features[is_toxic[doc_indices]], return_counts=True
    )
    doc_counts = np.diff(
        np.searchsorted(np.sort(features), [candidates, candidates + 1]), axis=0
    )[0]
    is_eligible = (toxic_doc_counts > 1) & (
        toxic_doc_counts * len(is_toxic) > is_toxic.sum() * doc_counts
    )
    candidates = candidates[is_eligible]
    doc_counts = doc_counts[is_eligible]
    pair_mask = is_toxic[doc_indices] & np.isin(features, candidates)
    doc_indices = doc_indices[pair_mask].astype(np.int64)
    features = np.searchsorted(candidates, features[pair_mask])

    strengths = np.full(len(candidates), _LEAK)
    for _ in range(_PASSES):
        log_p_clean = np.log1p(-_LEAK) + np.bincount(
            doc_indices, np.log1p(-strengths)[features], len(is_toxic)
        )
        expected_counts = strengths * np.bincount(
            features, (-1 / np.expm1(log_p_clean))[doc_indices], len(candidates)
        )
        strengths = expected_counts / (doc_counts + _CLEAN_CREDIT)
    strength_by_feature = np.zeros(1 << _CAUSE_BITS, np.float32)
    strength_by_feature[candidates] = strengths
    return strength_by_feature


def _word_and_stem_hashes(words: WordSpans) -> np.ndarray:
    """Return two hashed noisy-OR features per word: the full word and its stem."""
    return hash_to_buckets(
        np.stack([words.hashes(), mix64(words.prefixes(_STEM_BYTES))]), _CAUSE_BITS
    )


def _fit_tagger(batches: list[WordSpans], tags: np.ndarray) -> LinearChainCRF:
    features = np.hstack(
        [_extract_features(words).astype(np.int32) for words in batches]
    )
    return fit_crf(
        features,
        np.concatenate([_sequence_start_mask(words) for words in batches]),
        tags,
        1 << _HASH_BITS,
    )


def _split_words(texts: TextBatch) -> WordSpans:
    return texts.lower().words(NOT_ALPHANUMERIC)


def _sequence_start_mask(words: WordSpans) -> np.ndarray:
    is_start = np.zeros(len(words.starts) + 1, bool)
    is_start[words.offsets] = True
    return is_start[:-1]


def _extract_features(words: WordSpans) -> np.ndarray:
    """Return hashed features for each word: the unigram, the bigram ending at it, three prefixes and a suffix."""
    hashes = words.hashes()
    bigrams = mix64(np.roll(hashes, 1) * ~_sequence_start_mask(words)) + hashes
    affixes = [
        words.prefixes(_STEM_BYTES - 1),
        words.prefixes(_STEM_BYTES),
        words.prefixes(8),
        words.suffixes(4),
    ]
    templates = np.stack([hashes, bigrams, *affixes])
    return hash_to_buckets(
        mix64(templates) + np.arange(len(templates), dtype=np.uint64)[:, None],
        _HASH_BITS,
    )


def _tag_texts(model: LinearChainCRF, threshold: float, texts: TextBatch) -> list:
    words = _split_words(texts)
    text_indices = words.owners
    marginals = model.marginals(_extract_features(words), _sequence_start_mask(words))
    toxic_indices = np.flatnonzero(marginals >= threshold)
    run_starts, run_lengths = find_runs(
        toxic_indices - np.arange(len(toxic_indices)), text_indices[toxic_indices]
    )
    first_words = toxic_indices[run_starts]
    last_words = toxic_indices[run_starts + run_lengths - 1]
    byte_offsets = np.stack(
        [
            words.starts[first_words],
            words.starts[last_words] + words.lengths[last_words],
        ]
    )
    starts, ends = _byte_to_char_offsets(texts, byte_offsets, text_indices[first_words])
    span_scores = reduce_segments(
        np.maximum, marginals[toxic_indices], lengths_to_offsets(run_lengths)
    )
    spans = pa.StructArray.from_arrays(
        [starts, ends, span_scores], ["start", "end", "score"]
    )
    offsets = np.searchsorted(first_words, words.offsets).astype(np.int32)
    return [
        reduce_segments(np.maximum, marginals, words.offsets),
        pa.ListArray.from_arrays(offsets, spans),
    ]


def _byte_to_char_offsets(
    texts: TextBatch, offsets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in ``texts.data`` to character offsets within the corresponding texts."""
    continuations = np.flatnonzero(texts.data >> 6 == 2)
    starts = texts.offsets[text_indices]
    return (
        offsets
        - starts
        - (
            np.searchsorted(continuations, offsets)
            - np.searchsorted(continuations, starts)
        )
    )
