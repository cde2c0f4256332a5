"""Expand features into model terms by one-hot encoding and standardization.

During training this runs inside the tasks, so only the compact features are shuffled and cached.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from storecast.forecasters.blocks import Block
from storecast.forecasters.persistence import Persistent
from storecast.functions.encoding import ASSORTMENTS, NO_HOLIDAY, STORE_TYPES

FEATURES = (
    *(
        "weekday",
        "on_promo",
        "month",
        "holiday_kind",
        "school_out",
        "day",
        "week",
        "day_number",
    ),
    *("type_no", "assortment_no", "long_promo", "log_distance"),
    *("store_level", "usual_effect"),
)

# Levels to one-hot encode. One level of each feature is dropped as the reference category.
ONE_HOT_LEVELS = {
    "weekday": range(1, 7),
    "on_promo": [1],
    "month": range(2, 13),
    "holiday_kind": range(NO_HOLIDAY),
    "school_out": [1],
    "type_no": range(1, len(STORE_TYPES)),
    "assortment_no": range(1, len(ASSORTMENTS)),
    "long_promo": [1],
}
TURN_OF_MONTH = (29, 30, 31, 1, 2, 3)


def log_baseline(block: Block) -> np.ndarray:
    """Return the log baseline sales for each row's store and day pattern."""
    return block["store_level"] + block["usual_effect"]


@dataclass(frozen=True)
class Scales(Persistent):
    """The mean and scale used to standardize each continuous feature."""

    spreads: dict[str, Sequence[float]]

    @classmethod
    def around(cls, mean_day: float, stats: dict[str, Sequence[float]]) -> "Scales":
        """Build scales from `stats`, adding fixed scales for dates and log-sales effects."""
        return cls(
            {"usual_effect": (0.0, 0.25), "day_number": (mean_day, 365.0), **stats}
        )

    def extended(self, stats: dict[str, Sequence[float]]) -> "Scales":
        """Return a copy that also scales the columns in `stats`, adding one term for each."""
        return Scales(self.spreads | stats)

    @property
    def columns(self) -> list[str]:
        """The input columns required by `terms`."""
        return list(dict.fromkeys([*FEATURES, *self.spreads]))

    @property
    def n_terms(self) -> int:
        """The number of columns in the matrix returned by `terms`."""
        return sum(map(len, ONE_HOT_LEVELS.values())) + 1 + len(self.spreads)

    def mean(self, feature: str) -> float:
        """Return the mean used to standardize the feature."""
        return self.spreads[feature][0]

    def terms(self, block: Block) -> np.ndarray:
        """Build the term matrix: indicator columns followed by standardized continuous features."""
        indicators = [
            block[name] == level
            for name in ONE_HOT_LEVELS
            for level in ONE_HOT_LEVELS[name]
        ]
        turn_of_month = np.isin(block["day"], TURN_OF_MONTH)
        z_scores = [
            (block[name] - self.mean(name)) * self._per_unit(name)
            for name in self.spreads
        ]
        return np.array(
            [*indicators, turn_of_month, *z_scores], block["store_level"].dtype
        ).T

    def weighted_terms(self, weights: Sequence[float]) -> Column:
        """Return the dot product of `terms` and `weights` as a column expression."""
        terms = [
            *(
                f"int({name} = {level})"
                for name in ONE_HOT_LEVELS
                for level in ONE_HOT_LEVELS[name]
            ),
            f"int(day in {TURN_OF_MONTH})",
            *(
                f"(`{name}` - ({self.mean(name)}d)) * {self._per_unit(name)}d"
                for name in self.spreads
            ),
        ]
        products = (
            f"{weight}d * {term}" for weight, term in zip(weights, terms, strict=True)
        )
        return expr(" + ".join(products))

    def _per_unit(self, feature: str) -> float:
        mean, scale = self.spreads[feature]
        return 1 / scale if scale > 1e-6 * max(1.0, abs(mean)) else 0.0
