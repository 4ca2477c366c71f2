"""Strict, typed access to JSON documents through Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+(?:[,\]}]|$))"
# A number that exceeds variant decimal precision, or whose exponent may be out of range for a double.
_OVERSIZED_NUMBER_PATTERN = r"[-.\d]{39}|[-.\d]++[eE][-+]?\d{3}"
# Captures everything up to the next oversized number outside a string literal, then the number itself.
_NEXT_OVERSIZED_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|(?!{_OVERSIZED_NUMBER_PATTERN})[-\d][-+.\deE]*+)*+)({_NUMBER_PATTERN})'
_TOKEN_PATTERN = rf"[\[\]{{}}]|(?:{_STRING_PATTERN}|[^\[\]{{}}])++"
# The parser's maximum nesting depth is 1,000.
_LEVELS_PER_PART = 500


def parse_wrapped_json(text: Column) -> Column:
    """Parse ``text`` as the first element of a two-element array, for ``unwrap_json`` to validate.

    Spark's parser stops after one value and ignores trailing content. The second element, a hash
    of the text, is a sentinel that only parses intact when the entire text is a single JSON value.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def unwrap_json(wrapped: Column, text: Column) -> Column:
    """Extract the document from ``parse_wrapped_json(text)``; null unless all of ``text`` is valid JSON."""
    hash_matches = F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(hash_matches, F.try_variant_get(wrapped, "$[0]", "variant"))


def quote_oversized_numbers(text: Column) -> Column:
    """Quote the numbers in ``text`` that a variant would round or reject, preserving them verbatim as strings."""
    return F.regexp_replace(text, _NEXT_OVERSIZED_NUMBER_PATTERN, '$1"$2"')


def reduce_to_parser_limits(text: Column) -> Column:
    """Simplify ``text`` to fit the parser's limits. The result is valid JSON if and only if ``text`` is.

    Oversized numbers are replaced with 0.5. In deeply nested documents, each subtree 500 levels down is validated
    separately and replaced with null. This is slow, and intended for texts that have already failed to parse.
    """

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        part = state["part"]
        stack = state["outer"]
        new_depth = depth + _depth_delta(token)
        new_part = F.concat(part, token)
        is_opening = new_depth > depth
        is_closing = new_depth < depth
        parent_part = F.concat(
            F.get(stack, 0), F.when(F.try_parse_json(new_part).isNotNull(), " null ")
        )
        return (
            F.when(
                is_opening & (new_depth % _LEVELS_PER_PART == 0),
                make_state(new_depth, token, F.array_prepend(stack, part)),
            )
            .when(
                is_closing & (depth % _LEVELS_PER_PART == 0),
                make_state(new_depth, parent_part, F.slice(stack, 2, F.size(stack))),
            )
            .otherwise(make_state(new_depth, new_part, stack))
        )

    def make_state(depth: Column, part: Column, stack: Column) -> Column:
        return F.struct(depth.alias("depth"), part.alias("part"), stack.alias("outer"))

    def track_depth_until_limit(depth: Column, token: Column) -> Column:
        return F.when(depth < _LEVELS_PER_PART, depth + _depth_delta(token)).otherwise(
            depth
        )

    simplified = F.regexp_replace(text, _NEXT_OVERSIZED_NUMBER_PATTERN, "$1 0.5")
    tokens = F.regexp_extract_all(simplified, F.lit(_TOKEN_PATTERN), 0)
    initial_state = make_state(F.lit(0), F.lit(""), F.array().cast("array<string>"))
    flattened = F.aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda state: F.when(state["depth"] == 0, state["part"]),
    )
    return F.when(
        F.aggregate(tokens, F.lit(0), track_depth_until_limit) < _LEVELS_PER_PART,
        simplified,
    ).otherwise(flattened)


def may_exceed_parser_limits(text: Column) -> Column:
    """Check whether parser limits could explain a parse failure. False for short texts and most truncated ones."""
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    boundary_chars = F.concat(F.substring(trimmed, 1, 1), F.substring(trimmed, -1, 1))
    return (F.octet_length(text) > 2 * _LEVELS_PER_PART) & boundary_chars.rlike(
        r"\[\]|\{\}|[-\d]\d"
    )


def get_array_at(document: Column, path: str = "$") -> Column:
    """Return the JSON array at ``path``, or null for any other value."""
    return F.try_variant_get(document, path, "array<variant>")


def is_string_at(document: Column, path: str) -> Column:
    """Check whether ``path`` holds a JSON string."""
    return _get_type_at(document, path) == "STRING"


def is_integer_at(document: Column, path: str) -> Column:
    """Check whether ``path`` holds a 64-bit integer written without quotes, a fraction or an exponent."""
    return _get_type_at(document, path) == "BIGINT"


def get_string_at(document: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null for any other value."""
    return F.when(
        is_string_at(document, path), F.try_variant_get(document, path, "string")
    )


def get_integer_at(document: Column, path: str) -> Column:
    """Return the JSON integer at ``path``, or null for any other value."""
    return F.when(
        is_integer_at(document, path), F.try_variant_get(document, path, "bigint")
    )


def _depth_delta(token: Column) -> Column:
    return F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)


def _get_type_at(document: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(document, path, "variant"))
