"""Tests for quality rules against Python and SQL references. Low-quality texts are synthetic."""

import math
import re
from collections import Counter
from itertools import chain

import pytest

from storecast.llm.quality import QualityModel, with_base_rules
from storecast.llm.queries import BASE_QUALITY_RULES_SQL, quality_verdicts
from storecast.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    preserves_conflicting_columns,
    generate_text,
    run_sql_on_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values


def numbered(start: int, n_words: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + n_words))


def reference_counts(text: str) -> dict:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_base_counts_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a a",
            "a a a",
            "a a a a",
            "a b c A b c",
            "ab c d a bc d",
            "x\n \n \nx\nx\r\n\nx",
        ),
        *(numbered(0, 49), numbered(0, 50)),
        *(f"{numbered(0, 25)} {numbered(100, n)} {numbered(0, 25)}" for n in (49, 50)),
        *(generate_text(seed, 60, "a b\n") for seed in range(20)),
        generate_text(1, 150_000),
        "same " * 150_000,
    ]
    for row in collect_sorted(with_base_rules(documents(spark, texts))):
        assert row == row | reference_counts(row["text"] or "")


def test_query_matches_reference_sql_and_labels(spark, data_dir, sample_docs):
    quality_df = quality_verdicts(spark, data_dir)
    expected = run_sql_on_documents(sample_docs, BASE_QUALITY_RULES_SQL)
    assert_same_rows(quality_df.drop("kept", "log_ratio").toArrow(), expected)
    labelled_df = quality_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    assert labelled_df.where("kept != (quality = 1 and not base_failed)").isEmpty()


def test_log_ratio_matches_multinomial_reference(spark):
    texts = ["a b, a", "b a c", "c!! c!! a", None]

    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text or "")
        return [*tokens, *zip(tokens, [*tokens[1:], ""])]

    raw_counts, trusted_counts = (
        Counter(chain(*map(extract_ngrams, subset))) for subset in (texts, texts[:2])
    )
    raw_probs = {
        ngram: count / raw_counts.total() for ngram, count in raw_counts.items()
    }
    log_ratios = {
        ngram: math.log(
            (trusted_counts[ngram] + 1024 * prob)
            / (trusted_counts.total() + 1024)
            / prob
        )
        for ngram, prob in raw_probs.items()
    }
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text)))
        / max(len(extract_ngrams(text)), 1)
        for text in texts
    ]
    docs = documents(spark, texts)
    scored_df = QualityModel.fit(docs, docs.where("doc_id < 2"), bucket_bits=10).judge(
        docs
    )
    assert [row["log_ratio"] for row in collect_sorted(scored_df)] == pytest.approx(
        expected, abs=1e-6
    )


def test_filters_unlabelled_documents_by_quality(spark, as_if_huge_corpus):
    noisy_texts = [
        generate_text(seed, 200).replace(" ", separator)
        for seed, separator in enumerate(["| ", "!! "] * 5)
    ]
    edge_cases = [
        (500, None),
        (501, generate_text(501, 99)),
        (501, generate_text(501, 99)),
        (None, generate_text(502, 99)),
    ]
    texts = [
        *(generate_text(seed, 200) for seed in range(200)),
        *noisy_texts,
        *edge_cases,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "N_WORDS", "log_ratio"
    )
    trusted_df = documents(
        spark, [(doc_id, "") for doc_id in (*range(100), 0, None, 9999)]
    )
    model = QualityModel.fit(docs, trusted_df)

    filtered_df = model.keep_good(docs)
    assert values(filtered_df, "doc_id") == [None, *range(200), 501, 501]
    assert filtered_df.columns == docs.columns and set(values(filtered_df, "kept")) == {
        "mine"
    }
    assert values(model.judge(docs).where("base_failed"), "doc_id") == [500]
    assert preserves_conflicting_columns(model.judge(docs))


def replace_word(text: str, index: int) -> str:
    return " ".join("ba" if i == index else word for i, word in enumerate(text.split()))


@pytest.mark.parametrize(
    "copies",
    [
        pytest.param([generate_text(999, 200)] * 100, id="distinct ids"),
        pytest.param([(500, generate_text(999, 200))] * 100, id="one id"),
        pytest.param([(None, generate_text(999, 200))] * 100, id="null ids"),
        pytest.param(
            [replace_word(generate_text(999, 200), 2 * i) for i in range(100)],
            id="near copies",
        ),
    ],
)
def test_keeps_clean_text_duplicated_across_a_third_of_rows(spark, copies):
    docs = documents(
        spark, [*(generate_text(seed, 200) for seed in range(200)), *copies]
    )
    model = QualityModel.fit(docs, docs.where("doc_id < 100"))
    assert model.keep_good(docs).count() == 300


def test_applies_only_base_rules_without_trusted_text(spark):
    docs = documents(spark, [numbered(0, 60).replace(" ", " | "), "short"])
    for model in (
        QualityModel.fit(docs, docs.limit(0)),
        QualityModel.fit(docs.limit(0), docs),
    ):
        assert values(model.judge(docs), "kept", "log_ratio") == [
            (False, 0.0),
            (True, 0.0),
        ]
    assert model.judge(docs.limit(0)).collect() == []


def test_filter_plan_has_no_python_udf_shuffle_or_repeated_tokenization(sample_docs):
    filtered_df = QualityModel((0.0, 0.1)).keep_good(sample_docs)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    # Expect one call each for words, symbols and n-gram tokens.
    assert plan.count("regexp_extract_all") == 3
