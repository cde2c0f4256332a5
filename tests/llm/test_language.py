"""Tests for cross-parsing, using a substring search reference and held-out texts."""

import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from storecast.llm.language import CHUNK_BYTES, CrossParser, LanguageIdentifier
from storecast.llm.queries import language_predictions
from storecast.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_sorted,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

# Synthetic languages; the first two share an alphabet.
SYLLABLES = {"ab": "ba ke li mo nu", "cd": "bu ko le mi na", "ef": "да же ли мо ну"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(seed, 200, SYLLABLES[lang]))
        for lang, n_texts in (("ab", 300), ("cd", 2), ("ef", 10))
        for seed in range(n_texts)
    ]
    edge_cases = [(None, "qqq qqq"), ("ab", None), ("gh", ""), ("gh", "12 34")]
    return create_small_dataframe(spark, rows + edge_cases, "lang string, text string")


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(with_conflicting_columns(labelled, "passage", "slot"))


def count_phrases(text: bytes, sample: bytes) -> int:
    count = 0
    while text:
        match_length = max(
            n for n in range(min(len(text), len(sample)) + 1) if text[:n] in sample
        )
        text, count = text[max(match_length, 1) :], count + 1
    return count


@pytest.mark.parametrize("sample", ["a" * 7, "a" * 700, generate_text(1, 300)], ids=len)
def test_phrases_span_chunk_boundaries(sample):
    texts = [
        text.encode()
        for text in (
            "a" * 3000,
            generate_text(1, 400),
            "a" * CHUNK_BYTES,
            generate_text(2, 300),
        )
    ]
    phrase_counts = CrossParser({"xx": sample.encode()}).phrases(texts)
    assert phrase_counts[:, 0].tolist() == [
        count_phrases(text, sample.encode()) for text in texts
    ]


@settings(deadline=None)
@given(st.text("ab é", min_size=1), st.lists(st.text("abc é", min_size=1), min_size=1))
def test_phrases_are_the_longest_matches(sample, texts):
    sample, texts = sample.encode(), [text.encode() for text in (*texts, texts[0] * 40)]
    phrase_counts = CrossParser({"xx": sample}).phrases(texts)
    assert phrase_counts[:, 0].tolist() == [
        count_phrases(text, sample) for text in texts
    ]


def test_identifies_languages_with_little_training_data(spark, identifier):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (6, 50, 100_000)]
    docs = documents(
        spark,
        [
            generate_text(-1, n_words, SYLLABLES[lang]).upper()
            for lang, n_words in cases
        ],
    )
    rows = collect_sorted(identifier.identify(docs))
    assert [row["lang_pred"] for row in rows] == [lang for lang, _ in cases]
    assert all(0.5 < row["score"] <= 1 for row in rows)


def test_sample_is_bounded_and_independent_of_partitioning(labelled):
    model = LanguageIdentifier.fit(labelled, sample_chars=1024)
    assert set(model.samples) == set(SYLLABLES)
    assert all(300 < len(sample.decode()) < 1040 for sample in model.samples.values())
    assert LanguageIdentifier.fit(labelled.repartition(7), sample_chars=1024) == model
    with pytest.raises(ValueError, match="more than 2"):
        LanguageIdentifier.fit(labelled, max_languages=2)


def test_handles_edge_case_rows(spark, identifier, as_if_huge_corpus):
    valid_text = generate_text(-2, 30, SYLLABLES["ab"])
    texts = [
        None,
        "",
        " \n",
        "12 + 3 €",
        "漢字 かな",
        (5, valid_text),
        (5, valid_text),
        (None, valid_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "lang", "score", "lang_pred"
    )
    rows = collect_sorted(identifier.identify(docs))
    assert [(row["lang_pred"], row["score"]) for row in rows[:4]] == [("und", 0.0)] * 4
    assert rows[4]["lang_pred"] in SYLLABLES and rows[4]["score"] < 0.1
    assert len({(row["lang_pred"], row["score"]) for row in rows[5:]}) == 1

    filtered_df = identifier.keep_identified(docs)
    assert values(filtered_df, "doc_id", "score") == [
        (None, "mine"),
        (5, "mine"),
        (5, "mine"),
    ]
    assert (
        preserves_conflicting_columns(filtered_df)
        and identifier.identify(docs.limit(0)).collect() == []
    )


def test_breaks_ties_alphabetically(spark):
    model = LanguageIdentifier({"zz": b" one two ", "aa": b" one two "})
    [row] = model.identify(documents(spark, ["one two"])).collect()
    assert row.lang_pred == "aa" and row.score < 0.5


def test_model_without_labels_predicts_und_and_does_not_filter_by_language(
    spark, labelled
):
    empty_model = LanguageIdentifier.fit(labelled.limit(0))
    docs = documents(spark, ["word", "12"])
    assert values(empty_model.identify(docs), "lang_pred") == ["und", "und"]
    assert values(empty_model.keep_identified(docs), "text") == ["word"]


def test_identifies_held_out_documents_without_label_leakage(
    spark, data_dir, sample_docs, out_dir
):
    rows = collect_sorted(language_predictions(spark, data_dir))
    docs = collect_sorted(sample_docs)
    held_out_ids = [
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
    ]
    assert [row["doc_id"] for row in rows if row["held_out"]] == held_out_ids
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, docs)
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    sample_docs.withColumn("lang", masked_lang).write.parquet(
        f"{out_dir}/documents.parquet"
    )
    assert collect_sorted(language_predictions(spark, out_dir)) == rows
