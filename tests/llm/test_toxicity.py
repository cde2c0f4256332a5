"""Tests for toxicity classifier chains using held-out accuracy. Abusive words are synthetic."""

from functools import partial
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from storecast.llm import toxicity
from storecast.llm.queries import toxicity_scores
from storecast.llm.tables import read_corpus_table
from storecast.llm.toxicity import (
    Features,
    Link,
    ToxicityChain,
    describe,
    predict_out_of_fold,
)
from storecast.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_sorted,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"
CUE_WORDS = (["grok", "snarf", "blerg"], ["smite", "thwack", "zap"])


@pytest.fixture(scope="module")
def corpus():
    """Generate texts and labels. A text is severe if it is both an insult and a threat."""
    rng, texts, labels = Random(1), [], []
    for doc_id in range(1200):
        flags = [int(rng.random() < 0.3) for _ in CUE_WORDS]
        cues = [rng.choice(words) for flag, words in zip(flags, CUE_WORDS) if flag]
        texts.append(" ".join([generate_text(doc_id, rng.randint(5, 80)), *cues]))
        labels.append((doc_id, *flags, int(all(flags))))
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark, corpus):
    texts, labels = corpus
    edge_cases = [
        (None, 1, 1, 1),
        (5000, 1, 1, 1),
        (0, None, None, None),
        (801, None, None, 0),
        labels[1],
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "insult", "draw", "label_0"
    )
    return ToxicityChain.fit(
        docs,
        create_small_dataframe(spark, labels[:800] + edge_cases, LABELS_SCHEMA),
        CATEGORIES,
    )


def test_predicts_all_categories_on_held_out_texts(spark, corpus, chain):
    texts, labels = corpus
    predictions = values(chain.classify(documents(spark, texts)), "doc_id", *CATEGORIES)
    assert np.equal(predictions, labels)[800:].mean(axis=0).min() >= 0.99


def test_later_models_use_earlier_probabilities_as_features(chain):
    n_inputs = [
        len(link.weights) - len(link.vocabulary) for link in chain.links.values()
    ]
    assert n_inputs == [3, 4, 5]
    ablated_chain = ToxicityChain(chain.links | {"insult": Link()})
    text = pa.array([f"{generate_text(0, 30)} grok smite"])
    assert chain.probabilities(text)[0]["severe"].as_py() > 0.9
    assert ablated_chain.probabilities(text)[0]["severe"].as_py() < 0.5


def test_out_of_fold_predictions_have_no_label_leakage(corpus):
    texts, labels = corpus
    features = Features.of(describe(pa.array(texts)))
    folds = np.arange(len(texts)) % 3
    insult_labels = np.array(labels, float)[:, 1]
    before = predict_out_of_fold(features, insult_labels, folds)
    after = predict_out_of_fold(
        features, np.where(folds == 0, 1 - insult_labels, insult_labels), folds
    )
    assert (before == after)[folds == 0].all() and (before != after)[folds != 0].all()


def plain_link(
    words: list[set], dense: np.ndarray, labels: np.ndarray, used: np.ndarray
):
    """Fit a dense reference logistic regression on the rows selected by `used`.

    Return a function that maps dense features to probabilities for all rows.
    """
    term_features = []
    class_masks = [used & (labels == 1), used & (labels == 0)]
    class_sizes = np.sum(class_masks, axis=1)
    for term in sorted(set().union(*words)):
        has_term = np.array([term in doc_words for doc_words in words])
        doc_freqs = np.sum(has_term & class_masks, axis=1)
        observed = np.array([doc_freqs, class_sizes - doc_freqs])
        expected = np.outer(observed.sum(axis=1), class_sizes) / class_sizes.sum()
        g_score = 2 * sum(
            obs * np.log(obs / exp)
            for obs, exp in zip(observed.flat, expected.flat)
            if obs
        )
        rates = (doc_freqs + class_sizes / class_sizes.sum()) / class_sizes
        if doc_freqs[0] > 1 and g_score >= toxicity.MIN_G_SCORE and rates[0] > rates[1]:
            term_features.append(has_term * np.log(rates[0] / rates[1]))

    design = np.column_stack([dense, *term_features])
    weights, ridge = np.zeros(design.shape[1]), toxicity.RIDGE_PENALTY * np.eye(
        design.shape[1]
    )
    for _ in range(40):
        predicted = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (used * predicted * (1 - predicted)) @ design + ridge
        gradient = design.T @ (used * (predicted - labels)) + ridge @ weights
        weights -= np.linalg.solve(hessian, gradient)
    return lambda inputs: 1 / (
        1 + np.exp(-np.column_stack([inputs, *term_features]) @ weights)
    )


def test_probabilities_match_dense_reference_chain(spark, corpus):
    texts, labels = (part[:400] for part in corpus)
    # Add label noise to keep the probabilities away from 0 and 1.
    labels = [
        (doc_id, *(flag ^ (doc_id % 11 == 0) for flag in flags))
        for doc_id, *flags in labels
    ]
    docs = documents(spark, texts)
    chain = ToxicityChain.fit(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA), CATEGORIES
    )
    rows = collect_sorted(
        chain.classify(docs).withColumn("fold", pmod(xxhash64("text"), lit(3)))
    )

    words = [set(text.split()) for text in texts]
    folds = np.array([row["fold"] for row in rows])
    word_counts = [
        (len(text.split()), len(distinct)) for text, distinct in zip(texts, words)
    ]
    train_features = inference_features = np.column_stack(
        [np.ones(len(texts)), np.log1p(word_counts)]
    )
    for category, targets in zip(CATEGORIES, np.transpose(labels)[1:]):
        fit_reference = partial(plain_link, words, train_features, targets)
        expected = fit_reference(folds >= 0)(inference_features)
        assert [row[f"p_{category}"] for row in rows] == pytest.approx(
            expected, abs=5e-3
        )
        fold_predictions = [
            fit_reference(folds != fold)(train_features) for fold in range(3)
        ]
        train_features = np.column_stack(
            [train_features, np.choose(folds, fold_predictions)]
        )
        inference_features = np.column_stack([inference_features, expected])


def test_training_sample_respects_row_and_entry_limits(spark, corpus):
    texts, labels = corpus
    fit_args = (
        documents(spark, texts),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
    )
    assert (
        len(
            toxicity._collect_training_sample(*fit_args, max_rows=50, max_entries=10**6)
        )
        == 50
    )
    sample = toxicity._collect_training_sample(
        *fit_args, max_rows=1000, max_entries=500
    )
    assert 400 < len(Features.of(sample["described"].combine_chunks()).terms) <= 500


def test_sampling_preserves_rare_category_positives_and_base_rate(spark):
    # Half of the rare positives contain a cue word. For the rest, the base rate is the only signal.
    texts = [
        generate_text(doc_id, 20) + " grok" * (doc_id % 100 == 0)
        for doc_id in range(3000)
    ]
    labels = [(doc_id, int(doc_id % 50 == 0), 0, 0) for doc_id in range(3000)]
    fit_args = (
        documents(spark, texts),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
        ["insult"],
    )

    sample = toxicity._collect_training_sample(
        *fit_args, max_rows=300, max_entries=10**6
    )
    is_positive = sample["label_0"].to_numpy() == 1
    weights = sample["weight"].to_numpy()
    assert len(sample) == 300 and list(weights[is_positive]) == [1] * 60
    assert weights.sum() == pytest.approx(3000, rel=0.15)

    chain = ToxicityChain.fit(*fit_args, max_rows=300)
    probabilities = chain.probabilities(pa.array(texts)).field("insult").to_numpy()
    assert probabilities[::100].min() > 0.9
    assert probabilities.mean() == pytest.approx(0.02, rel=0.3)


def test_handles_edge_case_rows(spark, chain, as_if_huge_corpus):
    toxic_text = f"{generate_text(1, 40)} “GROK”, snarf!"
    long_text = f"{generate_text(2, 150_000)} {toxic_text} blerg"
    texts = [
        None,
        "",
        " \n",
        long_text,
        (4, toxic_text),
        (4, toxic_text),
        (None, toxic_text),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "insult", "p_insult")
    rows = collect_sorted(chain.classify(docs))
    assert [row["insult"] for row in rows] == [False] * 3 + [True] * 4
    assert [row["p_insult"] for row in rows[:3]] == [0, 0, 0]
    assert preserves_conflicting_columns(chain.classify(docs))
    assert chain.classify(docs.limit(0)).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0, None, 0), (1, 0, None, 0)]])
def test_flags_nothing_without_positive_examples(spark, labels):
    docs = documents(spark, ["grok", None])
    model = ToxicityChain.fit(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA), CATEGORIES
    )
    assert (
        values(model.classify(docs), "p_insult", "p_threat", "severe")
        == [(0, 0, False)] * 2
    )


def test_query_detects_held_out_toxic_documents(spark, data_dir, tmp_path):
    larger_data_dir = Path(data_dir).with_name("sf0.1")
    labels = read_corpus_table(spark, str(larger_data_dir), "labels")
    is_held_out = col("doc_id") % 5 == 0
    labels.where(~is_held_out).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(larger_data_dir / "documents.parquet")

    ground_truth_df = labels.where(is_held_out).selectExpr(
        "doc_id", "toxic = 1 as labelled"
    )
    scores = (
        toxicity_scores(spark, str(tmp_path)).join(ground_truth_df, "doc_id").toPandas()
    )
    assert scores.toxic[scores.labelled].mean() >= 0.9
    assert scores.toxic[~scores.labelled].mean() <= 0.005
