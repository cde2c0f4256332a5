"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model over a text's hashed terms, its length, and the
probabilities of the preceding categories. Training uses out-of-fold probabilities to prevent label
leakage, so that later models do not rely on them more than is justified on unseen texts.

Each model selects its terms with a G-test and scales them by their log-count ratios (Wang and
Manning, 2012). The test removes spuriously correlated words, whose contributions would accumulate
in very long texts.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    size,
    try_divide,
    xxhash64,
)

from storecast.functions.draws import DEFAULT_SEED, uniform
from storecast.llm.lookups import Lookup
from storecast.llm.tasks import to_list_array, lengths_to_offsets, apply_text_udf
from storecast.llm.words import (
    PUNCTUATION,
    PUNCTUATION_TO_SPACES,
    normalize_texts,
    hash_words,
)
from storecast.sources.scratch import materialize

TERM_BITS = 22
PUNCTUATION_MARKS = [bytes([mark]) for mark in PUNCTUATION]
# Minimum G statistic for selecting a term; about one term in ten thousand reaches it by chance.
MIN_G_SCORE = 15.0
RIDGE_PENALTY = 0.3
# A fit has converged once a Newton step would lower the loss by less than this many nats.
MIN_GAIN = 1e-4


@dataclass(frozen=True)
class Features:
    """Features for a batch of texts: distinct `terms`, their indices in `rows`, and `dense` values."""

    rows: np.ndarray
    terms: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, text_features: pa.StructArray) -> "Features":
        """Build features from the output of `describe`."""
        terms, n_words = text_features.flatten()
        n_terms = terms.value_lengths().to_numpy()
        dense = np.column_stack(
            [np.ones(len(terms)), np.log1p(n_words), np.log1p(n_terms)]
        )
        row_indices = np.arange(len(terms), dtype=np.int32).repeat(n_terms)
        return cls(row_indices, terms.flatten().to_numpy(), dense)

    def plus(self, probabilities: np.ndarray) -> "Features":
        """Return new features with a preceding category's probabilities as an extra dense column."""
        return Features(
            self.rows, self.terms, np.column_stack([self.dense, probabilities])
        )

    def counts(self, row_mask: np.ndarray) -> np.ndarray:
        """Return the document frequency of every possible term hash within the selected rows."""
        counts = np.zeros(1 << TERM_BITS, np.int32)
        np.add.at(counts, self.terms[row_mask[self.rows]], np.int32(1))
        return counts


class DesignMatrix:
    """Sparse design matrix: dense features followed by the scaled vocabulary terms."""

    def __init__(self, features: Features, vocabulary: np.ndarray, scales: np.ndarray):
        in_vocabulary = np.isin(features.terms, vocabulary, kind="table")
        self.rows = features.rows[in_vocabulary]
        self.columns = vocabulary.searchsorted(features.terms[in_vocabulary])
        self.dense, self.scales = features.dense, scales
        self.width = self.dense.shape[1] + len(scales)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product `X @ weights`."""
        dense_weights, sparse_weights = np.split(weights, [self.dense.shape[1]])
        products = (sparse_weights * self.scales)[self.columns]
        return self.dense @ dense_weights + np.bincount(
            self.rows, products, len(self.dense)
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Compute the transposed matrix-vector product `X.T @ values`."""
        sums = np.bincount(self.columns, values[self.rows], len(self.scales))
        return np.concatenate([values @ self.dense, sums * self.scales])


def describe(texts: pa.Array) -> pa.StructArray:
    """Extract each text's hashed `terms` (distinct words and punctuation marks) and `n_words`."""
    terms, n_terms, n_words = [], [], []
    for text in normalize_texts(texts):
        words = text.translate(PUNCTUATION_TO_SPACES).split()
        distinct_tokens = {
            *words,
            *(mark for mark in PUNCTUATION_MARKS if mark in text),
        }
        terms.append((hash_words(distinct_tokens) >> (64 - TERM_BITS)).astype(np.int32))
        n_terms.append(len(distinct_tokens))
        n_words.append(len(words))
    term_lists = to_list_array(lengths_to_offsets(n_terms), np.concatenate(terms))
    return pa.StructArray.from_arrays(
        [term_lists, pa.array(n_words)], ["terms", "n_words"]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _conjugate_gradient(matvec: Callable, rhs: np.ndarray) -> np.ndarray:
    """Solve the positive definite system `matvec(x) = rhs` to a relative residual of 1%."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while residual @ residual > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        squared_norm = residual @ residual
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution


def _fit_logistic_regression(
    design: DesignMatrix, labels: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    """Minimize the sample-weighted, L2-regularized log loss using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        logits = design.times(weights)
        return (
            sample_weight @ (np.logaddexp(0, logits) - labels * logits)
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        variance = sample_weight * probabilities * (1 - probabilities)
        return (
            design.transposed_times(variance * design.times(vector))
            + RIDGE_PENALTY * vector
        )

    weights = np.zeros(design.width)
    while True:
        probabilities = _sigmoid(design.times(weights))
        gradient = (
            design.transposed_times(sample_weight * (probabilities - labels))
            + RIDGE_PENALTY * weights
        )
        step = _conjugate_gradient(hessian_vector_product, gradient)
        if step @ gradient < 2 * MIN_GAIN:
            return weights
        while loss(weights - step) > loss(weights) - 0.1 * step @ gradient:
            step /= 2
        weights = weights - step


def _select_significant_terms(
    features: Features, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms that pass the G-test for a category, and their log-count ratios."""
    counts = np.stack([features.counts(labels == 1), features.counts(labels == 0)])
    candidate_terms = np.flatnonzero(counts[0] > 1).astype(np.int32)
    doc_freqs = counts[:, candidate_terms]
    class_sizes = np.array([[(labels == 1).sum()], [(labels == 0).sum()]])
    term_rates = doc_freqs.sum(axis=0) / class_sizes.sum()

    observed = np.vstack([doc_freqs, class_sizes - doc_freqs])
    expected = np.vstack([class_sizes * term_rates, class_sizes * (1 - term_rates)])
    observed_to_expected = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    log_ratios = np.subtract(
        *np.log(
            (doc_freqs + class_sizes / class_sizes.sum() + 1e-9)
            / np.maximum(class_sizes, 1)
        )
    )
    is_significant = (
        2 * (observed * np.log(observed_to_expected)).sum(axis=0) >= MIN_G_SCORE
    ) & (log_ratios > 0)
    return candidate_terms[is_significant], log_ratios[is_significant]


@dataclass(frozen=True)
class Link:
    """Logistic regression model for one category. Predicts 0 if `weights` is None."""

    vocabulary: np.ndarray | None = None
    scales: np.ndarray | None = None
    weights: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1,
    ) -> "Link":
        """Fit on the rows whose label is not NaN.

        `sample_weight` applies to the loss only. The G-test counts each row once, since weighting
        adds no statistical evidence.
        """
        if not (labels == 1).any():
            return cls()
        terms_and_scales = _select_significant_terms(features, labels)
        design = DesignMatrix(features, *terms_and_scales)
        return cls(
            *terms_and_scales,
            _fit_logistic_regression(
                design, labels == 1, sample_weight * ~np.isnan(labels)
            ),
        )

    def predict(self, features: Features) -> np.ndarray:
        """Return the positive-class probability for each row."""
        if self.weights is None:
            return np.zeros(len(features.dense))
        return _sigmoid(
            DesignMatrix(features, self.vocabulary, self.scales).times(self.weights)
        )


def predict_out_of_fold(
    features: Features,
    labels: np.ndarray,
    folds: np.ndarray,
    sample_weight: np.ndarray | float = 1,
) -> np.ndarray:
    """Predict each row's probability using a model fitted with that row's fold held out."""
    probabilities = np.zeros(len(labels))
    for fold in np.unique(folds):
        model = Link.fit(
            features, np.where(folds == fold, np.nan, labels), sample_weight
        )
        probabilities[folds == fold] = model.predict(features)[folds == fold]
    return probabilities


@dataclass(frozen=True)
class ToxicityChain:
    """Ordered per-category models, each using the preceding models' predictions as features."""

    links: dict[str, Link]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_rows: int = 20_000,
        max_entries: int = 6_000_000,
        n_folds: int = 3,
    ) -> "ToxicityChain":
        """Fit a chain on `labels`, which has a `doc_id` and one 0/1 column per category.

        Training uses a deterministic sample of untruncated texts: at most `max_rows` labelled
        documents with at most `max_entries` terms in total. Positive rows of rarer categories are
        sampled at higher rates. Inverse probability weighting preserves the true base rates.

        Texts are deduplicated, and conflicting labels resolve to 1. A null label excludes the row
        for that category only; labels without a matching document are ignored. A category with no
        positive examples predicts 0.
        """
        sample = _collect_training_sample(
            docs, labels, categories, max_rows, max_entries
        )
        features = Features.of(sample["described"].combine_chunks())
        folds = sample["draw"].to_numpy() % n_folds
        weights = sample["weight"].to_numpy()
        sample_weight = weights / weights.min(initial=math.inf)
        models = {}
        for i, category in enumerate(categories):
            targets = sample[f"label_{i}"].fill_null(np.nan).to_numpy()
            models[category] = Link.fit(features, targets, sample_weight)
            if i + 1 < len(categories):
                features = features.plus(
                    predict_out_of_fold(features, targets, folds, sample_weight)
                )
        return cls(models)

    def probabilities(self, texts: pa.Array) -> pa.StructArray:
        """Predict the probability of each category for each text."""
        features = Features.of(describe(texts))
        has_terms = np.bincount(features.rows, minlength=len(texts)) > 0
        columns = []
        for model in self.links.values():
            columns.append(model.predict(features) * has_terms)
            features = features.plus(columns[-1])
        return pa.StructArray.from_arrays(columns, list(self.links))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `p_<category>` and a `<category>` flag for each full `text`, without a shuffle.

        A flag is true only if the probability is strictly greater than `threshold`. Null or blank
        texts have probability 0 in every category. Identical texts get identical results.
        """
        fields = ", ".join(f"`{name}`: double" for name in self.links)
        scores = apply_text_udf(self.probabilities, f"struct<{fields}>")
        flags = {name: scores[name] > threshold for name in self.links}
        return docs.withColumns(
            flags | {f"p_{name}": scores[name] for name in self.links}
        )


def _draw_priority_sample(
    labelled: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Draw a priority sample (Duffield et al., 2007); `weight` is the inverse inclusion probability.

    Each row's sampling weight is the inverse rate of its rarest positive label.
    """
    positive_rates = (
        labelled.fillna(0, list(label_cols)).agg(*map(avg, label_cols)).first()
    )
    inverse_rates = [
        try_divide(name, lit(rate or 0.0))
        for name, rate in zip(label_cols, positive_rates)
    ]
    sampling_weight = greatest(lit(1.0), *inverse_rates)
    ranked = labelled.withColumn(
        "rank", uniform(DEFAULT_SEED, "doc_id") / sampling_weight
    )
    candidates = ranked.orderBy("rank").limit(max_rows + 1)
    n_rows, max_rank = candidates.agg(count("*"), F.max("rank")).first()
    threshold = max_rank if n_rows > max_rows else math.inf
    weight = 1 / least(lit(1.0), threshold * sampling_weight)
    return ranked.filter(col("rank") < threshold).select(
        "doc_id", *label_cols, weight.alias("weight")
    )


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_entries: int,
) -> pa.Table:
    """Collect sampled features (`described`), labels and `weight`, sorted by text hash (`draw`)."""
    label_exprs = {
        f"label_{i}": col(name).cast("double") for i, name in enumerate(categories)
    }
    max_labels = [F.max(name).alias(name) for name in label_exprs]
    labelled = materialize(
        labels.select(
            "doc_id", *[label.alias(name) for name, label in label_exprs.items()]
        )
        .dropna(how="all", subset=list(label_exprs))
        .groupBy("doc_id")
        .agg(*max_labels)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = _draw_priority_sample(labelled, list(label_exprs), max_rows)
    texts = Lookup(sampled_labels, "doc_id").onto(docs.select("doc_id", "text"))
    text_features = apply_text_udf(describe, "terms array<int>, n_words bigint")
    deduplicated = materialize(
        texts.withColumns({"draw": xxhash64("text"), "described": text_features})
        .groupBy("draw")
        .agg(
            first("described").alias("described"),
            F.min("weight").alias("weight"),
            *max_labels,
        )
    )
    term_counts = deduplicated.select(
        "draw", size("described.terms").alias("size")
    ).toArrow()
    term_counts = term_counts.sort_by("draw")
    n_within_limit = np.searchsorted(
        np.cumsum(term_counts["size"].to_numpy()), max_entries, "right"
    )
    if n_within_limit < len(term_counts):
        deduplicated = deduplicated.filter(
            col("draw") < term_counts["draw"][n_within_limit].as_py()
        )
    return deduplicated.toArrow().sort_by("draw")
