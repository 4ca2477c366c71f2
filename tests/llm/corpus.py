"""Small test corpora. All texts, labels and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.llm.texts import TextBatch
from tests.support import make_df

SYLLABLES = {
    "north": "ka sk tor vi hel und ø ström ja ek".split(),
    "south": "la mi só re bel ci ón pa dor gu".split(),
    "east": "ко ва ни ст ра мо ль же пи ду".split(),
    "west": "th ing er wh ou ed ly an st of".split(),
}

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row results score predicted doc variant origin data words start width hash count label draw size fingerprint "
    "root first windows removed kept n_bytes spans rank whole length hit_words units lang_pred host verdict a.b"
).split()


def generate_prose(seed: int, num_words: int, language: str = "west") -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(f"{seed} {language}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def generate_junk_text(seed: int, num_words: int) -> str:
    """Generate low-quality text: all caps, repeated words or a pipe-delimited list."""
    words = generate_prose(seed, num_words).split()
    variants = [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[: num_words // 12] for _ in range(12)),
        " | ".join(words),
    ]
    return variants[seed % len(variants)]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long texts and words, ties and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r"),
        (9004, "12345 ... ?!"),
        (9005, "É İ ẞ \u00a0 \x1c \x00 雲 🙂 e\u0301"),
        (9006, generate_prose(9006, 20_000)),
        (9007, "x" * 30_000),
        (9008, generate_prose(9008, 40)),
        (9008, generate_prose(9008, 40)),
        (-9009, generate_prose(9008, 40)),
        (None, generate_prose(9010, 40)),
        (9011, "One"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, optionally followed by columns with conflicting names."""
    df = make_df(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(df) if add_conflicting_columns else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, label int")


def make_texts(values: Iterable[str | bytes | None]) -> TextBatch:
    return TextBatch.of(pa.array(list(values), pa.binary()))


def split_words(
    text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+"
) -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run ``sql`` in DuckDB, with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
