"""Tests for per-section token counts against a reference computed from tokenizer offsets."""

from itertools import groupby

import pytest
from pyspark.sql.functions import expr, lit

from storecast.llm.queries import section_token_counts
from storecast.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER
from storecast.llm.token_counts import (
    count_field_tokens,
    count_tokens,
    lead_and_paragraphs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    load_reference_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


def assert_counts(counts_df, texts: dict, tokenizer, rule: str) -> None:
    rows = counts_df.orderBy("doc_id", "section_no").collect()
    assert {row.doc_id for row in rows} == set(texts)
    for doc_id, sections in groupby(rows, lambda row: row.doc_id):
        text, prev_end = texts[doc_id] or "", 0
        spans = [
            range(*offsets)
            for offsets in tokenizer.encode(text, add_special_tokens=False).offsets
        ]
        index_by_rule = {
            "first": lambda n: 0,
            "middle": lambda n: (n - 1) // 2,
            "last": lambda n: -1,
        }
        for section in sections:
            section_span = range(prev_end, section.char_end)
            overlaps = [
                min(span.stop, section_span.stop) - max(span.start, section_span.start)
                for span in spans
            ]
            assert section.char_start == prev_end
            assert section.n_tokens == sum(
                span[index_by_rule[rule](len(span))] in section_span for span in spans
            )
            assert section.n_crossing == sum(
                0 < overlap < len(span) for overlap, span in zip(overlaps, spans)
            )
            prev_end = section.char_end
        assert prev_end == len(text)


@pytest.mark.parametrize(
    "rule, file",
    [("first", BYTE_TOKENIZER), ("middle", WORD_TOKENIZER), ("last", BYTE_TOKENIZER)],
)
def test_assigns_boundary_crossing_tokens_by_rule(spark, as_if_huge_corpus, rule, file):
    texts = [*EDGE_CASE_TEXTS, "information overload", generate_text(1, 30_000)]
    section_lengths = expr(
        "transform(array(3, 0, null, -2, 1, 1, 9, 4), n -> struct('part', n))"
    )
    docs = with_conflicting_columns(documents(spark, texts), "sections", "n_tokens")
    counts_df = count_tokens(docs, section_lengths, rule, file)
    assert_counts(
        counts_df, dict(enumerate(texts)), load_reference_tokenizer(file), rule
    )


def test_query_counts_lead_and_paragraph_tokens(spark, data_dir, sample_docs):
    texts = {row["doc_id"]: row["text"] for row in collect_sorted(sample_docs)}
    assert_counts(
        section_token_counts(spark, data_dir),
        texts,
        load_reference_tokenizer(BYTE_TOKENIZER),
        "middle",
    )


def test_section_counts_for_edge_case_rows(spark):
    docs = documents(
        spark, [(1, "Go on. Now!\n\nEnd"), (2, None), (None, "x"), (None, "x")]
    )
    counts_df = count_tokens(docs, lead_and_paragraphs())
    assert values(
        counts_df, "doc_id", "char_end", "section", "n_tokens", "n_crossing"
    ) == [
        *[(None, 1, "lead", 1, 0)] * 2,
        (1, 7, "lead", 3, 1),
        (1, 13, "paragraph", 4, 1),
        (1, 16, "paragraph", 1, 0),
        (2, 0, None, 0, 0),
    ]
    assert values(count_tokens(docs.filter("doc_id = 1"), lit(None)), "n_tokens") == [8]
    assert count_tokens(docs.limit(0), lead_and_paragraphs()).isEmpty()


def test_counts_field_tokens_in_concatenated_text(spark):
    schema = "doc_id bigint, text string, note string, rest string"
    records_df = spark.createDataFrame([(1, "in", None, "formation age")], schema)
    counts_df = count_field_tokens(records_df, ["text", "note", "rest"], separator="")
    expected = [("note", 0, 0), ("rest", 2, 1), ("text", 0, 1)]
    assert values(counts_df, "section", "n_tokens", "n_crossing") == expected
    with pytest.raises(ValueError, match="rule"):
        count_field_tokens(records_df, ["text"], rule="half")
