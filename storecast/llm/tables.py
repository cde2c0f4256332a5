"""Schemas and readers for the corpus tables, and helpers for loading tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
MIN_TASK_BYTES = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is a single file that fits in one partition.

    Such a file may not be splittable, and text processing costs far more than this small shuffle.
    """
    df = read_corpus_table(spark, data_dir, name)
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_partitions = min(spark.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES)
    is_small = (
        n_bytes <= spark._jconf.filesMaxPartitionBytes() and len(df.inputFiles()) == 1
    )
    return df.repartition(n_partitions) if is_small and n_partitions > 1 else df


def tokenizer_path(file: str) -> Path:
    """Return a tokenizer file's path. Relative paths resolve against `$TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), file)


def read_tokenizer(file: str) -> str:
    """Read a `tokenizers` JSON file. Relative paths resolve against `$TOKENIZER_DIR`.

    Only the driver needs the file; its contents are sent to the executors with the job.
    """
    return tokenizer_path(file).read_text(encoding="utf-8")
