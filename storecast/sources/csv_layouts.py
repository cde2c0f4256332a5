"""Schemas and strict line-by-line parsing for delivered CSV files.

Spark's CSV reader is too permissive for delivery validation: it skips blank lines, repairs stray
quotes and parses `+5` as a number. Each line is therefore validated against its layout first, so
that a malformed line is rejected with a reason and never affects adjacent lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    nvl2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

# Field validation patterns, in Java regex syntax.
INTEGER = "-?[0-9]{1,18}"
DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
FLAG = "[01]"
WEEKDAY = "[1-7]"
DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
YEAR = "[0-9]{4}"
MONTH = "1[0-2]|0?[1-9]"
WEEK = "5[0-3]|[1-4][0-9]|0?[1-9]"
HOLIDAY = "[0abc]"
ANY_FIELD = '"[^"]*+"|[^",]*+'


@dataclass(frozen=True)
class Field:
    """A CSV column definition. Only the last field may omit its pattern to accept any text."""

    name: str
    sql_type: str
    pattern: str | None
    nullable: bool = False

    @property
    def syntax(self) -> str:
        """Regex matching the field, quoted or unquoted, allowing an empty value if nullable."""
        if self.pattern is None:
            return f"(?:{ANY_FIELD})"
        value_pattern = f"(?:{self.pattern}){'?' if self.nullable else ''}"
        return f'(?:"{value_pattern}"|{value_pattern})'


@dataclass(frozen=True)
class Layout:
    """The schema of a CSV file with a header: its file name, target table and ordered fields."""

    file_name: str
    table: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        """The names of the typed columns."""
        return [field.name for field in self.fields]

    @property
    def syntax(self) -> str:
        """Regex matching a complete, well-formed line."""
        return r"\A" + ",".join(field.syntax for field in self.fields) + r"\z"


HISTORY = Layout(
    "train.csv",
    "history",
    (
        Field("store", "bigint", INTEGER),
        Field("day_of_week", "int", WEEKDAY),
        Field("sale_date", "date", DATE),
        Field("sales", "bigint", INTEGER, nullable=True),
        Field("customers", "bigint", INTEGER, nullable=True),
        Field("is_open", "int", FLAG, nullable=True),
        Field("promo", "int", FLAG),
        Field("state_holiday", "string", HOLIDAY, nullable=True),
        Field("school_holiday", "int", FLAG),
    ),
)

STORES = Layout(
    "store.csv",
    "stores",
    (
        Field("store", "bigint", INTEGER),
        Field("store_type", "string", "[a-d]"),
        Field("assortment", "string", "[a-c]"),
        Field("competition_distance", "double", DECIMAL, nullable=True),
        Field("competition_open_since_month", "int", MONTH, nullable=True),
        Field("competition_open_since_year", "int", YEAR, nullable=True),
        Field("promo2", "int", FLAG),
        Field("promo2_since_week", "int", WEEK, nullable=True),
        Field("promo2_since_year", "int", YEAR, nullable=True),
        Field("promo_interval", "string", None, nullable=True),
    ),
)

REQUESTS = Layout(
    "test.csv",
    "requests",
    (
        Field("forecast_id", "bigint", INTEGER),
        Field("store", "bigint", INTEGER),
        Field("day_of_week", "int", WEEKDAY),
        Field("sale_date", "date", DATE),
        Field("is_open", "int", FLAG, nullable=True),
        Field("promo", "int", FLAG),
        Field("state_holiday", "string", HOLIDAY, nullable=True),
        Field("school_holiday", "int", FLAG),
    ),
)


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Filter `lines` to the layout's file, skip the header and parse with `typed_lines`."""
    is_data_line = (col("file_name") == layout.file_name) & (col("line_no") > 1)
    return typed_lines(lines.filter(is_data_line), layout)


def typed_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Validate each `line_text` and parse it into typed columns.

    Returns the input columns, `accepted`, the rejection `reason` and the layout's fields, which
    are all null for a rejected line.
    """
    text = expr(r"left(line_text, length(line_text) - int(endswith(line_text, '\r')))")
    # In a well-formed line, quotes only enclose fields and only the last field can contain commas.
    raw_values = split(replace("text", lit('"')), ",", len(layout.fields))
    parsed_df = (
        lines.withColumn("text", text)
        .withColumn("cells", when(col("text").rlike(layout.syntax), raw_values))
        .withColumns(
            {
                field.name: expr(
                    f"try_cast(nullif(cells[{index}], '') as {field.sql_type})"
                )
                for index, field in enumerate(layout.fields)
            }
        )
        .withColumn(
            "reason", nvl2("cells", _conversion_error(layout), _syntax_error(layout))
        )
    )
    value_exprs = [
        f"if(reason is null, {name}, null) as {name}" for name in layout.names
    ]
    return parsed_df.selectExpr(
        *lines.columns, "reason is null as accepted", "reason", *value_exprs
    )


def _conversion_error(layout: Layout) -> Column:
    """Return the error for a well-formed line with an invalid date (e.g. 2021-02-30), else null."""
    date_cols = [field.name for field in layout.fields if field.sql_type == "date"]
    return coalesce(
        *[when(isnull(name), f"bad {name}") for name in date_cols], lit(None)
    )


def _syntax_error(layout: Layout) -> Column:
    """Return the error for a line that doesn't match the layout. Evaluated only for such lines."""
    # Append a trailing comma so that every field, including the last, is comma-terminated.
    terminated_line = concat("text", lit(","))
    fields = regexp_extract_all(terminated_line, lit(rf"\G({ANY_FIELD}),"))
    valid_prefix_pattern = "".join(
        f"(?:{field.syntax}," for field in layout.fields
    ) + ")?" * len(layout.fields)
    first_invalid_index = regexp_count(
        regexp_extract(terminated_line, rf"\A{valid_prefix_pattern}", 0), lit(",")
    )
    return (
        when(col("text") == "", "blank line")
        .when(array_join(fields, ",") != col("text"), "misplaced quote")
        .when(
            size(fields) != len(layout.fields), f"expected {len(layout.fields)} fields"
        )
        .otherwise(
            get(lit([f"bad {name}" for name in layout.names]), first_invalid_index)
        )
    )
