"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is
the data directory containing `labels` and `benchmark`. Filter stages return rows of `docs`
unchanged, including any extra columns. Every stage processes full texts and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from storecast.llm.bpe import encode_and_decode
from storecast.llm.decontamination import Decontaminator
from storecast.llm.language import LanguageIdentifier
from storecast.llm.near_duplicates import NearDuplicateDetector
from storecast.llm.quality import QualityModel
from storecast.llm.queries import trusted_documents
from storecast.llm.tables import read_corpus_table, read_texts
from storecast.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in `lang`.

    Rows with a null `lang` are excluded from training but still classified. Duplicate rows are
    either all kept or all dropped.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or dissimilar to those labelled as good.

    Rows with a null id are excluded from the trusted set but still scored. Duplicate rows are
    either all kept or all dropped.
    """
    return QualityModel.fit(docs, trusted_documents(spark, sf_dir)).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per cluster.

    Rows with no words or a null id are not clustered and are retained.
    """
    return NearDuplicateDetector().keep_one(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text leaks a benchmark item, regardless of id. Null texts are retained."""
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).keep_clean(
        docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids`, `n_tokens` and the `decoded` text.

    Null or empty text yields no tokens. Existing columns with these names are overwritten.
    """
    encoded_df = encode_and_decode(docs).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
