"""Tests for the corpus pipeline, using the sample tables with injected test rows."""

from random import Random

import pytest

import corpus_pipeline
from storecast.llm.tables import SCHEMAS, WORD_TOKENIZER, read_corpus_table
from storecast.sources.scratch import materialize
from storecast.sources.tables import create_small_dataframe
from tests.llm.support import (
    collect_sorted,
    preserves_conflicting_columns,
    load_reference_tokenizer,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def result(spark, data_dir):
    return collect_sorted(corpus_pipeline.run(spark, data_dir))


def test_output_documents_are_fully_encoded(sample_docs, result):
    texts = dict(values(sample_docs, "doc_id", "text"))
    output_texts = [texts[row["doc_id"]] for row in result]
    assert len(texts) / 2 < len(set(output_texts)) == len(output_texts) < len(texts)
    assert [row["token_ids"] for row in result] == reference_token_ids(
        load_reference_tokenizer(WORD_TOKENIZER), output_texts
    )


def test_each_stage_drops_expected_rows(spark, data_dir, sample_docs, result):
    # Build synthetic rows from sample texts that pass every stage.
    texts = dict(values(sample_docs, "doc_id", "text"))
    clean_texts = sorted((texts[row["doc_id"]] for row in result), key=len)[-3:]
    reversed_texts = [" ".join(reversed(text.split())) for text in clean_texts]
    benchmark_text = read_corpus_table(spark, data_dir, "benchmark").first().text
    noisy_text = reversed_texts[0].replace(" ", "!! ")
    expected_drops = {
        "language_id": {
            1000: None,
            1001: "",
            1002: "12 34 " * 50,
            1003: "漢字 かな " * 50,
        },
        "quality_rules": {
            1004: clean_texts[0][:90],
            1005: clean_texts[0][:90] * 9,
            1006: noisy_text,
        },
        "near_duplicates": {1007: clean_texts[0], 1008: f"{clean_texts[1]} and more"},
        "decontamination": {1009: f"{reversed_texts[0]} {benchmark_text}"},
        "bpe_encoding": {},
    }
    extra_rows = [
        (1010, reversed_texts[1]),
        (1010, reversed_texts[1]),
        (None, reversed_texts[2]),
    ]
    extra_rows += [case for cases in expected_drops.values() for case in cases.items()]
    extra_df = create_small_dataframe(
        spark, [(*row, None, None, None) for row in extra_rows], SCHEMAS["documents"]
    )
    docs = with_conflicting_columns(
        sample_docs.union(extra_df), "score", "kept", "coverage", "n_tokens"
    )

    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir))
        dropped_ids = set(values(input_df, "doc_id")) - set(values(docs, "doc_id"))
        assert dropped_ids - set(texts) == set(expected_drops[name])
        assert name == "bpe_encoding" or docs.dtypes == input_df.dtypes
    assert values(docs, "doc_id") == [None, *(row["doc_id"] for row in result), 1010]
    assert preserves_conflicting_columns(docs)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_empty_output(spark, data_dir, name, stage):
    empty_df = materialize(create_small_dataframe(spark, [], SCHEMAS["documents"]))
    assert stage(spark, empty_df, data_dir).collect() == []


def test_large_corpus_code_paths_handle_skewed_keys_and_long_documents(
    spark, data_dir, sample_docs, result, as_if_huge_corpus
):
    # Build synthetic rows from sample texts that pass every stage.
    texts = dict(values(sample_docs, "doc_id", "text"))
    words = " ".join(
        texts[row["doc_id"]] for row in result if row["lang"] == "en"
    ).split()
    repeated_text, long_text = (
        " ".join(Random(n).choices(words, k=n)) for n in (80, 30_000)
    )
    extra_rows = [(1000, repeated_text), (None, None)] * 600 + [(1001, long_text)]
    extra_rows += [
        (2000 + i, f"{repeated_text} {word}")
        for i, word in enumerate(sorted(set(words))[:100])
    ]
    extra_df = create_small_dataframe(
        spark, [(*row, None, None, None) for row in extra_rows], SCHEMAS["documents"]
    )
    docs = with_conflicting_columns(sample_docs.union(extra_df))
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    assert values(docs.filter("doc_id is null or doc_id >= 1000"), "doc_id") == [
        1000,
        1001,
    ]
    assert preserves_conflicting_columns(docs)
