"""Per-delivery linear models, fitted together in two passes over the data."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from storecast.forecasters.base import Model
from storecast.forecasters.inputs import day_features, store_attributes
from storecast.forecasters.persistence import Persistent
from storecast.functions.encoding import ASSORTMENTS, NO_HOLIDAY, STORE_TYPES
from storecast.functions.errors import loss_target, loss_weight
from storecast.operators.skew import attach
from storecast.sources.scratch import materialize

FAMILY = "delivery_linear"
STORE_KEY = ("delivery_id", "store")
# Ridge penalty, in pseudo-observations. Shrinks effects towards 0, since a delivery may be tiny.
PRIOR_ROWS = 10.0

# Categorical features and the levels to one-hot encode for each.
CATEGORY_LEVELS = {
    "weekday": range(7),
    "on_promo": [1],
    "month": range(1, 13),
    "holiday_kind": range(NO_HOLIDAY),
    "school_out": [1],
    "type_no": range(len(STORE_TYPES)),
    "assortment_no": range(len(ASSORTMENTS)),
    "long_promo": [1],
    "distance_digits": range(1, 7),
}
TERMS = [
    "1",
    *(
        f"int({name} <=> {value})"
        for name in CATEGORY_LEVELS
        for value in CATEGORY_LEVELS[name]
    ),
]


def _build_features(
    df: DataFrame, stores_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Add `CATEGORY_LEVELS` features, baseline sales (`usual`) and delivery-level columns."""
    baseline = coalesce("store_means", "delivery_means")[col("on_promo")]
    joined_df = attach(attach(df, stores_df, STORE_KEY), deliveries_df, ["delivery_id"])
    return joined_df.withColumns(day_features()).withColumns(
        {
            "usual": baseline,
            "distance_digits": F.expr("int(ceil(log_distance / ln(10)))"),
        }
    )


@dataclass(frozen=True, eq=False)
class DeliveryWeights(Persistent):
    """Per-store attributes and mean sales, and per-delivery `n_train`, mean sales and `weights`."""

    stores: DataFrame
    deliveries: DataFrame

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the features and join the model weights on `delivery_id`."""
        return _build_features(df, self.stores, self.deliveries)


@dataclass(frozen=True, eq=False)
class DeliveryModels(Model):
    """Scales baseline sales by a linear factor. Predicts null for deliveries with no training rows."""

    def estimate(self) -> Column:
        factor = " + ".join(f"weights[{i}] * {term}" for i, term in enumerate(TERMS))
        return F.expr(f"usual * greatest({factor}, 0)")

    def details(self) -> list[Column]:
        return [zeroifnull("n_train").alias("n_train")]


def fit_deliveries(df: DataFrame, store_metadata_df: DataFrame) -> DeliveryModels:
    """Fit a model per delivery on trading rows and store metadata, minimizing percentage error.

    A row's baseline is its store's mean sales for the same promotion status. It falls back to the
    store's overall mean, or to the delivery-level means for stores with no training rows.
    """
    aggs = {"sold": F.sum(col("sales").cast("double")), "n_train": F.count("*")}
    aggs |= {
        "promoted": F.expr("sum(double(sales) * promo)"),
        "n_promoted": F.sum("promo"),
    }
    store_agg_df = df.groupBy(*STORE_KEY).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    totals_df = materialize(store_agg_df)
    means = F.expr("""array(
            coalesce(try_divide(sold - promoted, n_train - n_promoted), sold / n_train),
            coalesce(try_divide(promoted, n_promoted), sold / n_train))""")
    stores_df = materialize(
        totals_df.select(*STORE_KEY, means.alias("store_means")).join(
            store_attributes(store_metadata_df, STORE_KEY), list(STORE_KEY), "full"
        )
    )
    deliveries_df = materialize(
        totals_df.groupBy("delivery_id")
        .agg(*[F.sum(name).alias(name) for name in aggs])
        .select("delivery_id", "n_train", means.alias("delivery_means"))
    )

    # Pre-aggregate by feature values so `CATEGORY_LEVELS` bounds group size for any delivery.
    id_type = df.schema["delivery_id"].dataType.simpleString()
    weights_df = (
        _build_features(df, stores_df, deliveries_df)
        .groupBy("delivery_id", *CATEGORY_LEVELS)
        .agg(
            F.count("*").alias("n"),
            F.sum(loss_weight() * col("usual") ** 2).alias("weight"),
            F.sum(loss_weight() * col("usual") * loss_target()).alias("target"),
        )
        .selectExpr(
            "delivery_id",
            "n",
            "weight",
            "target",
            f"array({', '.join(TERMS)}) as terms",
        )
        .groupBy("delivery_id")
        .applyInArrow(_solve_weights, f"delivery_id {id_type}, weights array<double>")
    )
    fitted_df = materialize(deliveries_df.join(weights_df, "delivery_id"))
    return DeliveryModels(FAMILY, DeliveryWeights(stores_df, fitted_df))


def _solve_weights(cells: pa.Table) -> pa.Table:
    count, weight, target = (
        cells[name].to_numpy() for name in ("n", "weight", "target")
    )
    design = (
        cells["terms"].combine_chunks().flatten().to_numpy().reshape(len(cells), -1)
    )
    ridge = np.diag(
        [0.0, *[PRIOR_ROWS * weight.sum() / count.sum()] * (len(TERMS) - 1)]
    )
    coefficients = np.linalg.solve(
        design.T * weight @ design + ridge, design.T @ target
    )
    return pa.table(
        {"delivery_id": cells["delivery_id"][:1], "weights": [coefficients]}
    )
