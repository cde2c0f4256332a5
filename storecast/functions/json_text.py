"""JSON object parsing that validates the entire input string.

Spark's JSON functions stop after the first value, so they accept trailing garbage, and they either
retain or reject duplicate keys. Strings that pass regex validation stay in the JVM; the rest fall
back to Python's parser.
"""

import json
import sys

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    col,
    concat,
    lit,
    substr,
    to_json,
)

NUMBER = r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,20})?"
SCALAR = rf'(?:{NUMBER}|"[\w .-]*+"|true|false|null)'
MEMBER = rf'"\w++": ?(?:{SCALAR}|\[(?:{SCALAR}(?:, ?{SCALAR})*+)?\])'


def is_flat_json_object(column: str) -> Column:
    """Conservatively check for a simple, flat, single-line JSON object with no duplicate keys."""
    text = col(column)
    well_formed = text.rlike(rf"\A\{{(?:{MEMBER}(?:, ?{MEMBER})*+)?\}}\z")
    return (well_formed & ~text.rlike(r'("\w++":).*\1')).eqNullSafe(True)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_object(text: str | None, parse_constant=float) -> dict | None:
    try:
        parsed = json.loads(text or "", parse_constant=parse_constant)
    except (ValueError, RecursionError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _get_finite_member(value, key: str) -> float | None:
    number = value.get(key) if isinstance(value, dict) else None
    is_finite = type(number) in (int, float) and abs(number) <= sys.float_info.max
    return float(number) if is_finite else None


def compact_object(column: str) -> Column:
    """Reserialize a single JSON object on one line, and encode any other text as a JSON string.

    Unquoted `NaN` and `Infinity` are treated as invalid JSON.
    """

    @arrow_udf("string")
    def compact(texts: pa.Array) -> pa.Array:
        pairs = (
            (text, _parse_object(text, _reject_constant)) for text in texts.to_pylist()
        )
        return pa.array(
            [json.dumps(text if parsed is None else parsed) for text, parsed in pairs],
            pa.string(),
        )

    return compact(column)


def extract_member_numbers(column: str, member: str) -> Column:
    """Extract each top-level key, in order, with the finite number in its nested `member` field.

    Returns null unless the text is exactly one JSON object. Duplicate keys keep their last value.
    """

    def extract_entries(parsed: dict) -> list[tuple]:
        return [
            (key.encode(errors="replace"), _get_finite_member(value, member))
            for key, value in parsed.items()
        ]

    @arrow_udf("array<struct<name: string, number: double>>")
    def parse_batch(texts: pa.Array) -> pa.Array:
        objects = map(_parse_object, texts.to_pylist())
        return pa.array(
            [None if parsed is None else extract_entries(parsed) for parsed in objects],
            pa.list_(pa.struct({"name": pa.string(), "number": pa.float64()})),
        )

    return parse_batch(column)


def json_string(column: str) -> Column:
    """Encode a string column as a quoted and escaped JSON string."""
    return btrim(to_json(array(column)), lit("[]"))


def json_with_member(fields: Column, key: str, json_text: Column) -> Column:
    """Serialize a struct as a JSON object, prepending a member whose value is already JSON."""
    members = substr(to_json(fields, {"ignoreNullFields": "false"}), lit(2))
    return concat(lit(f'{{"{key}":'), json_text, lit(","), members)
