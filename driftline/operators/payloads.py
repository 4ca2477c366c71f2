"""Parsing of raw API response pages into bars.

A page's ``body`` is a JSON array with one array of fields per bar: the open time, then open, high,
low, close and volume as strings, then extra fields. A valid bar starts with an integer and five strings.
Malformed elements and pages are skipped without failing the job; ``classify_pages`` identifies them.
Each page is parsed within its own row, so the bars need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.execution import repartition_small_input
from driftline.functions import documents
from driftline.schemas import BAR_VALUES


class UnusablePageError(ValueError):
    """Raised when a raw page cannot be fully parsed."""


def with_document(responses: DataFrame) -> DataFrame:
    """Add ``document``, the parsed ``body``; null unless the entire body is valid JSON."""
    # JSON allows duplicate object keys, with the last taking precedence. By default Spark rejects such documents.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    document = F.col("document")
    retry_body = F.col("_retry")
    should_retry = document.isNull() & documents.may_exceed_parser_limits(body)
    return (
        repartition_small_input(responses)
        .withColumn("document", documents.parse_wrapped_json(body))
        .withColumn(
            "_retry", F.when(should_retry, documents.reduce_to_parser_limits(body))
        )
        .withColumn(
            "document", F.coalesce(document, documents.parse_wrapped_json(retry_body))
        )
        .withColumn(
            "document", documents.unwrap_json(document, F.coalesce(retry_body, body))
        )
        .drop("_retry")
    )


def with_elements(pages: DataFrame) -> DataFrame:
    """Add ``elements``, the body's top-level JSON array; null if the body is not an array."""
    return with_document(pages).withColumn(
        "elements", documents.get_array_at(F.col("document"))
    )


def is_valid_bar(element: Column) -> Column:
    """Check whether an element is an array that starts with an integer and five strings."""
    is_valid = documents.is_integer_at(element, "$[0]")
    for index in range(1, len(BAR_VALUES) + 1):
        is_valid &= documents.is_string_at(element, f"$[{index}]")
    return is_valid


def decode_bars(pages: DataFrame, hold_back: int = 0) -> DataFrame:
    """Return one row per valid bar, with the page metadata, ``element_index``, ``opentime`` and OHLCV values.

    The last ``hold_back`` valid bars of each page are dropped.
    """
    indexed = F.expr(
        "transform(elements, (bar, element_index) -> struct(element_index, bar))"
    )
    filtered = with_elements(pages).withColumn(
        "elements", F.filter(indexed, lambda entry: is_valid_bar(entry["bar"]))
    )
    return filtered.select(
        *_metadata_columns(pages), F.inline(_drop_last_elements(hold_back))
    ).selectExpr(
        *_metadata_columns(pages),
        "element_index",
        "try_variant_get(bar, '$[0]', 'bigint') AS opentime",
        *(
            f"try_variant_get(bar, '$[{index}]', 'string') AS {name}"
            for index, name in enumerate(BAR_VALUES, 1)
        ),
    )


def decode_slots(pages: DataFrame, hold_back: int = 0) -> DataFrame:
    """Return one unvalidated row per element, with the page metadata, ``element_index`` and all ``slots`` as strings.

    ``slots`` is null if the element is not an array; ``opentime`` is null unless the first field is an integer.
    The last ``hold_back`` elements of each page are dropped.
    """
    exploded = F.posexplode(_drop_last_elements(hold_back)).alias(
        "element_index", "element"
    )
    element = F.col("element")
    decoded_cols = {
        "opentime": documents.get_integer_at(element, "$[0]"),
        "slots": element.try_cast("array<string>"),
    }
    quoted = repartition_small_input(pages).withColumn(
        "body", documents.quote_oversized_numbers(F.col("body"))
    )
    return (
        with_elements(quoted)
        .select(*_metadata_columns(pages), exploded)
        .withColumns(decoded_cols)
        .drop("element")
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``element_count``, ``valid_count`` and ``outcome``.

    The outcome is ``no_body``, ``invalid_json``, ``not_array``, ``empty``, ``bad_elements`` or ``ok``.
    """
    count_cols = {
        "element_count": F.coalesce(F.array_size("elements"), F.lit(0)),
        "valid_count": F.coalesce(
            F.array_size(F.filter("elements", is_valid_bar)), F.lit(0)
        ),
    }
    outcome = """
        CASE WHEN body IS NULL OR body = '' THEN 'no_body'
             WHEN document IS NULL THEN 'invalid_json'
             WHEN elements IS NULL THEN 'not_array'
             WHEN element_count = 0 THEN 'empty'
             WHEN valid_count < element_count THEN 'bad_elements'
             ELSE 'ok' END"""
    return (
        with_elements(pages)
        .withColumns(count_cols)
        .withColumn("outcome", F.expr(outcome))
        .drop("document", "elements")
    )


def require_usable(pages: DataFrame) -> None:
    """Raise ``UnusablePageError`` if decoding would drop any page or element, for loads that must be complete."""
    invalid_page = (
        classify_pages(pages)
        .filter("outcome NOT IN ('ok', 'empty')")
        .select("page_id", "outcome")
        .first()
    )
    if invalid_page:
        raise UnusablePageError(
            f"Page {invalid_page.page_id} cannot be read in full: {invalid_page.outcome}."
        )


def _metadata_columns(pages: DataFrame) -> list[str]:
    return [name for name in pages.columns if name != "body"]


def _drop_last_elements(count: int) -> Column:
    return F.expr(f"slice(elements, 1, greatest(array_size(elements) - {count}, 0))")
