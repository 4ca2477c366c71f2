"""Column expressions and conventions shared by the corpus operators.

Operators that add columns preserve all input columns, overwriting any with the same name as an added one.
Input columns are packed into a single struct to avoid name collisions with intermediate columns.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from driftline.llm.texts import CHUNK_BYTES, TextBatch

DOCUMENT_KEY = ["doc", "variant"]

_MAX_LONG = (1 << 63) - 1


def document_key() -> list[Column]:
    """Return a non-null, two-column key that identifies and orders documents, even with null or duplicate ids.

    Null ids sort last. Ties among null or duplicate ids are broken by hashes of the text. Rows with the same
    id and text are treated as the same document.
    """
    surrogate_id = _MAX_LONG - F.shiftrightunsigned(F.xxhash64("text"), 16)
    return [
        F.coalesce(F.col("doc_id").cast("long"), surrogate_id).alias("doc"),
        F.hash("text").alias("variant"),
    ]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select the document key and pack all columns of ``docs`` into the ``row`` struct."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def unpack_row(df: DataFrame, **new_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct into columns. ``new_cols`` replace fields of the same name or are appended."""
    field_names = df.schema["row"].dataType.names
    existing_names = {name.lower() for name in field_names}
    row_cols = [
        new_cols.get(name.lower(), F.col("row")[name]).alias(name)
        for name in field_names
    ]
    return df.select(
        *row_cols,
        *(
            column.alias(name)
            for name, column in new_cols.items()
            if name not in existing_names
        ),
    )


def apply_text_kernel(
    df: DataFrame,
    kernel: Callable[[TextBatch], Sequence],
    schema: str,
    text_col: Column | str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to chunks of whole texts and add its results as the columns in ``schema``. No shuffle."""
    result_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(result_type))

    def apply_kernel(column: pa.Array) -> pa.Array:
        def to_struct_array(results: Sequence) -> pa.Array:
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_fields, strict=True)
            ]
            return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

        return pa.concat_arrays(
            [
                to_struct_array(kernel(texts))
                for texts in TextBatch.of(column).chunks(chunk_bytes)
            ]
        )

    # Marked nondeterministic only to stop a filter on a result column from evaluating the kernel twice.
    kernel_udf = F.arrow_udf(apply_kernel, result_type).asNondeterministic()
    results_df = df.select(
        F.struct("*").alias("row"), kernel_udf(text_col).alias("results")
    )
    return unpack_row(
        results_df, **{name: F.col("results")[name] for name in result_type.names}
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
