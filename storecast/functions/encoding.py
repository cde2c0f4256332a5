"""Fixed categorical encodings, so that codes never depend on the values present in the data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr, lit

# Known values of each categorical column, ordered by code.
STORE_TYPES = ("a", "b", "c", "d")
ASSORTMENTS = ("a", "b", "c")
HOLIDAY_KINDS = ("a", "b", "c")
NO_HOLIDAY = len(HOLIDAY_KINDS)


def ordinal(column: str, vocabulary: Sequence[str]) -> Column:
    """Return the value's zero-based index in the vocabulary, or null for unknown values."""
    branches = " ".join(
        f"when {value!r} then {index}" for index, value in enumerate(vocabulary)
    )
    return expr(f"case {column} {branches} end")


def type_code() -> Column:
    """Encode `store_type` as 0 to 3."""
    return ordinal("store_type", STORE_TYPES)


def assortment_code() -> Column:
    """Encode `assortment` as 0 to 2."""
    return ordinal("assortment", ASSORTMENTS)


def holiday_code() -> Column:
    """Encode `state_holiday` as 0 to 2 for known holiday types and 3 otherwise, including null."""
    return coalesce(ordinal("state_holiday", HOLIDAY_KINDS), lit(NO_HOLIDAY))


def indicator(column: str, value: int) -> Column:
    """Return 1 where the column equals `value` and 0 otherwise."""
    return expr(f"int({column} <=> {value})")


def one_hot(column: str, values: Iterable[int]) -> Column:
    """One-hot encode the column as an array with one indicator per value."""
    return array([indicator(column, value) for value in values])
