"""Small test corpora and reference implementations. All texts are synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from tokenizers import Tokenizer

from storecast.functions.names import named
from storecast.llm.lookups import BROADCAST_ROWS_SETTING
from storecast.llm.tables import read_tokenizer
from storecast.sources.tables import create_small_dataframe
from tests.support import LARGE_DATA_SETTINGS

# Disable lookup broadcasts, lower the hot-key threshold and use many small batches per task.
LARGE_CORPUS_SETTINGS = {
    **LARGE_DATA_SETTINGS,
    BROADCAST_ROWS_SETTING: "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "It's 12,345.6 — isn't it?!  Yes:\n\n\tA.B\r\n",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ ǅ é ́a ﬁ Ⅷ ½",
    "漢字かな　한글 한 👩‍👩‍👧 \U0001e4d0",
    "a\xa0 b   c\x85 d\x1c e\x00f ​",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext| </w> x</w>",
    "aaaaaaa " + "a" * 301 + " " + "!" * 77 + " " * 40,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """words lines windows tokens computed key text_key leak row n root component trusted
    size set salt weight source.url"""


def documents(spark, texts):
    """Create a documents DataFrame from (doc_id, text) pairs, or from texts numbered from 0."""
    rows = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *[
            f"'mine' as `{name}`"
            for name in (*CONFLICTING_COLUMNS.split(), *extra_columns)
        ],
    )


def preserves_conflicting_columns(df) -> bool:
    rows = df.select(*map(named, CONFLICTING_COLUMNS.split())).collect()
    return {value for row in rows for value in row} == {"mine"}


def generate_text(
    seed, n_words: int, syllables: str = "ba ke li mo nu ra se ti vo zu"
) -> str:
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def load_reference_tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(file_name))


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def collect_sorted(df, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def run_sql_on_documents(docs, query: str) -> pa.Table:
    return run_sql_on_tables(query, documents=docs)


def run_sql_on_tables(query: str, **tables) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()
