"""Queries that run each corpus operator on a data folder's full tables, given (spark, data_dir).

Texts and token ids are reported as digests, which makes two runs or two releases easy to compare.
The SQL constants are DuckDB reference queries for the parts of the results that SQL can express.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from storecast.llm.alignment import LinkCounts, TokenAligner
from storecast.llm.alignment_digests import summarize_alignments
from storecast.llm.bpe import encode_and_decode
from storecast.llm.chat import pack_conversations, unpack_conversations
from storecast.llm.chat_digests import digest_conversations
from storecast.llm.decontamination import Decontaminator
from storecast.llm.html_text import extract_text
from storecast.llm.language import LanguageIdentifier
from storecast.llm.lexical_search import StratifiedIndex
from storecast.llm.near_duplicates import NearDuplicateDetector
from storecast.llm.quality import QualityModel
from storecast.llm.records import TokenRecords
from storecast.llm.tables import read_corpus_table, read_texts
from storecast.llm.token_counts import count_tokens, lead_and_paragraphs
from storecast.llm.toxicity import ToxicityChain
from storecast.llm.vector_search import ExactSearch, quantize_embedding
from storecast.sources.scratch import materialize, output_folder

END_OF_DOCUMENT_ID = 1
QUERY_EVERY = 50

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.size + y.size - n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

BASE_QUALITY_RULES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS triple
    FROM split
),
twice AS (SELECT * FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM twice),
repeats AS (SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

# The chat template adds 24 characters per turn, and escaping adds one per `<|`.
CONVERSATION_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS spelled,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS learned,
           sum(24 + length(role) + length(text) + len(regexp_extract_all(text, '<\\*\|'))) AS chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(spelled) AS turns_sha256, length(learned) AS loss_chars,
       sha256(learned) AS loss_sha256, chars::BIGINT AS formatted_chars
FROM joined
"""

BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT true AS is_doc, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
),
terms AS (
    SELECT is_doc, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE is_doc GROUP BY ALL),
asked AS (SELECT DISTINCT id AS item_id, term FROM terms WHERE NOT is_doc),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
normalisers AS (SELECT doc_id, 10 + 90 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(
        1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN normalisers USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(
               list_zip(q.weights, c.weights), lambda it: it[1] * it[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity with a classifier chain: spam first, then toxic."""
    docs = read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "spam", 1 - col("quality")
    )
    chain = ToxicityChain.fit(docs, labels, ["spam", "toxic"])
    return chain.classify(docs).select("doc_id", "toxic", "p_toxic", "p_spam")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Pack conversations into prefix trees, unpack them and return the digests of each."""
    return digest_conversations(unpack_conversations(pack_conversations(turns)))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash its token ids and decoded text."""
    encoded = encode_and_decode(read_texts(spark, data_dir))
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's first sentence and in each of its paragraphs."""
    return count_tokens(read_texts(spark, data_dir), lead_and_paragraphs())


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them `held_out` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_texts(spark, data_dir).withColumn("held_out", held_out)
    identifier = LanguageIdentifier.fit(docs.filter(~col("held_out")))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents, and flag the one to keep in each group."""
    return NearDuplicateDetector().groups(read_texts(spark, data_dir))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_text(read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, and report the item with the highest coverage."""
    decontaminator = Decontaminator(read_corpus_table(spark, data_dir, "benchmark"))
    flagged = decontaminator.flag(read_texts(spark, data_dir))
    return flagged.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def token_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents' token ids as binary records, then read them back and checksum them."""
    records = TokenRecords(spark, f"{output_folder(spark, out_dir)}/token_records")
    records.write(read_texts(spark, data_dir), END_OF_DOCUMENT_ID)
    return records.scan(packed=True).select(
        "doc_id",
        "start",
        (length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as high quality."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(col("quality") == 1).select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, log-likelihood ratio against the trusted set and `kept`."""
    docs = read_texts(spark, data_dir)
    scored = QualityModel.fit(docs, trusted_documents(spark, data_dir)).judge(docs)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return StratifiedIndex.build(read_texts(spark, data_dir), only_for=items).search(
        items, k=10
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' tokens in each document, and score its links by corpus frequency."""
    aligned = (
        TokenAligner().align(read_texts(spark, data_dir)).select("doc_id", "alignment")
    )
    summaries = materialize(summarize_alignments(aligned))
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return (
        LinkCounts.count(summaries)
        .score(summaries)
        .select("doc_id", *count_cols, "groups_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding("embedding").alias("vector")
    )
    return ExactSearch(k=5).search(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors
    )
