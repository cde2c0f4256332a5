"""Data quality checks for missing and invalid values in model inputs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from storecast.functions.encoding import ASSORTMENTS, STORE_TYPES
from storecast.functions.missing import is_missing

REQUIRED_COLUMNS = (
    "sales",
    "customers",
    "is_open",
    "state_holiday",
    "store_type",
    "competition_distance",
)


def find_missing_values(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return rows with null or NaN in any of `columns`, with those columns' count and names."""
    missing = {name: is_missing(df, name) for name in columns}
    return df.withColumns(
        {
            "n_missing": sum(flag.cast("int") for flag in missing.values()),
            "missing_columns": concat_ws(
                ",", *[when(missing[name], name) for name in columns]
            ),
        }
    ).filter(col("n_missing") > 0)


def input_rules() -> dict[str, Column]:
    """Return the validation rule for each model input column."""
    return {
        "sales": col("sales") >= 0,
        "customers": col("customers") >= 0,
        "day_of_week": col("day_of_week").between(1, 7),
        "promo": col("promo").isin(0, 1),
        "school_holiday": col("school_holiday").isin(0, 1),
        "promo2": col("promo2").isin(0, 1),
        "store_type": col("store_type").isin(*STORE_TYPES),
        "assortment": col("assortment").isin(*ASSORTMENTS),
        "competition_distance": F.abs("competition_distance") < math.inf,
    }


def validate_inputs(df: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Count missing and invalid values in a single pass, returning one row per input column."""
    checks = []
    for name, is_valid in (rules or input_rules()).items():
        missing = is_missing(df, name)
        checks.append(
            struct(
                lit(name).alias("input_name"),
                count("*").alias("n_rows"),
                count_if(missing).alias("n_missing"),
                count_if(~missing & ~is_valid).alias("n_invalid"),
            )
        )
    passed = (col("n_rows") > 0) & (col("n_missing") + col("n_invalid") == 0)
    counts_df = df.agg(array(checks).alias("checks")).select(inline("checks"))
    return counts_df.withColumn("passed", passed)
