"""Document quality from counting rules and a likelihood ratio, in built-in functions only.

The ratio follows importance resampling with hashed n-grams (Xie et al., 2023). Two multinomials
over hashed unigrams and bigrams are counted: one in the trusted documents, one in the whole corpus.
A document's score is the mean log ratio of its n-grams, and a fixed threshold decides.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    length,
    lit,
    median,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from storecast.functions.names import unique_column_name
from storecast.llm.lookups import Lookup
from storecast.llm.tasks import sanitize_text
from storecast.sources.scratch import materialize

# In Java, white space is only the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
# The n-grams' tokens: words and runs of punctuation, apart, and in their own case.
TOKEN_PATTERN = r"\p{javaLetterOrDigit}+|\p{Punct}+|\S"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A text is marked by the lowest few hashes of its five-word runs that open with a short word. Since
# the words decide where a run opens, an edit changes only the runs around it.
FINGERPRINT_PATTERN = r" \S{2,4}+(?:\s++\S++){4}"
N_FINGERPRINTS = 5


def with_base_rules(docs: DataFrame) -> DataFrame:
    """Add counts over the words of each whole `text`, and whether they fail it.

    - `n_words`, and `word_chars`, the code points in them;
    - `n_symbols`: the characters among `#*$%&|<>`;
    - `n_dup_lines`: the lines with a word that equal an earlier line;
    - `n_repeat_words`: the words within three-word windows that occur more than once;
    - `base_failed`: fewer than `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` of them repeated.

    A null or empty text counts 0 throughout, and fails.
    """
    text = sanitize_text()
    words, lines, windows = (
        unique_column_name(it, docs) for it in ("words", "lines", "windows")
    )
    split = docs.withColumns(
        {
            words: regexp_extract_all(text, lit(WORD_PATTERN), 0),
            lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col(windows)),
    }
    counted = _with_columns_no_inline(
        split.withColumn(windows, _sorted_windows(col(words))),
        {name: count.cast("bigint") for name, count in counts.items()},
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return counted.drop(words, lines, windows).withColumn("base_failed", failed)


def _shift_left(items: Column, distance: int = 1) -> Column:
    return F.slice(items, distance + 1, size(items))


def _sorted_windows(words: Column) -> Column:
    """Each three-word window with its place, equal ones side by side. The last ones hold nulls."""
    return sort_array(
        arrays_zip(
            words.alias("first"),
            _shift_left(words).alias("second"),
            _shift_left(words, 2).alias("third"),
            sequence(lit(0), size(words)).alias("place"),
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    def places_if_equal(a: Column, b: Column) -> Column:
        equal = (a.third == b.third) & (a.second == b.second) & (a.first == b.first)
        return when(equal, array(a.place, b.place))

    def extend(covered: Column, place: Column) -> Column:
        fresh = place + 3 - greatest(place, covered.end)
        return struct((covered.words + fresh).alias("words"), (place + 3).alias("end"))

    places = flatten(
        array_compact(zip_with(windows, _shift_left(windows), places_if_equal))
    )
    nothing = struct(lit(0).alias("words"), lit(0).alias("end"))
    return aggregate(sort_array(places), nothing, extend, lambda covered: covered.words)


def _with_columns_no_inline(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """As `withColumns`, but through a generator, so that no later filter inlines the work again."""
    values = struct(*[value.alias(name) for name, value in columns.items()])
    holder = unique_column_name("computed", rows)
    computed = rows.withColumn(holder, explode(array(values)))
    return computed.withColumns({name: col(holder)[name] for name in columns}).drop(
        holder
    )


def _tokenize() -> Column:
    return regexp_extract_all(sanitize_text(), lit(TOKEN_PATTERN), 0)


def _ngram_buckets(token: Column, following: Column, n_buckets: int) -> list[Column]:
    """The buckets of a token's unigram and bigram. The last token is paired with ''."""
    hashes = [F.hash(token), F.hash(token, coalesce(following, lit("")))]
    return [it.bitwiseAND(n_buckets - 1) for it in hashes]


def _fingerprints() -> Column:
    runs = regexp_extract_all(sanitize_text(), lit(FINGERPRINT_PATTERN), 0)
    return F.slice(
        sort_array(transform(runs, lambda run: xxhash64(run))), 1, N_FINGERPRINTS
    )


def _downweight_duplicates(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Each row's `text`, `trusted` as true or null, and a `weight` that its copies share.

    The median number of texts that bear one of a text's marks estimates its family of near copies.
    A passage that makes up a lesser part of it rarely counts. Only hashes are grouped.
    """
    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    marked = texts.select("doc_id", "text_hash", _fingerprints().alias("marks"))
    ids = Lookup(
        trusted.select("doc_id").distinct().withColumn("trusted", lit(True)), "doc_id"
    )
    copies = ids.onto(marked, "left").groupBy("text_hash", "marks")
    distinct = materialize(
        copies.agg(F.count("*").alias("n"), F.max("trusted").alias("trusted"))
    )

    borne = distinct.select(
        "text_hash", "n", "trusted", explode_outer("marks").alias("mark")
    )
    bearers = distinct.select(explode(array_distinct("marks")).alias("mark")).groupBy(
        "mark"
    )
    families = (
        Lookup(bearers.count().filter("count > 1"), "mark")
        .onto(borne, "left")
        .groupBy("text_hash", "n", "trusted")
        .agg(median(coalesce("count", lit(1))).alias("n_alike"))
    )
    weights = families.selectExpr("text_hash", "trusted", "1 / (n * n_alike) as weight")
    notable = Lookup(weights.filter("weight < 1 or trusted"), "text_hash")
    return notable.onto(texts, "left").fillna({"weight": 1.0})


@dataclass(frozen=True)
class QualityModel:
    """For each bucket of n-grams, the log of its trusted over its raw frequency."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted: DataFrame, bucket_bits: int = 13
    ) -> "QualityModel":
        """Count the n-grams of all `docs`, and of those whose `doc_id` is in `trusted`.

        Every row counts, but copies and near copies, whatever their ids, share the weight of one
        text. Otherwise a clean text with very many would be rejected for its own weight in the
        corpus. Exact copies are trusted if any of them is. Each task sends a row per bucket.

        The trusted counts are smoothed towards the raw ones, so without trusted text all ratios are
        0 and only the base rules reject. Null and repeated trusted ids don't matter.
        """
        n_buckets = 2**bucket_bits
        texts = _downweight_duplicates(docs, trusted)
        tokens = col("tokens")
        pairs = arrays_zip(
            tokens.alias("token"), _shift_left(tokens).alias("following")
        )
        buckets = _ngram_buckets(col("token"), col("following"), n_buckets)
        counts = (
            texts.select("trusted", "weight", _tokenize().alias("tokens"))
            .select("trusted", "weight", inline(pairs))
            .select("trusted", "weight", explode(array(*buckets)).alias("bucket"))
            .groupBy("bucket")
            .agg(
                F.sum("weight").alias("raw"),
                expr("sum(if(trusted, weight, 0)) as trusted"),
            )
            .collect()
        )
        all_raw = sum(it.raw for it in counts)
        all_trusted = sum(it.trusted for it in counts)
        log_ratios = [0.0] * n_buckets
        for bucket, n_raw, n_trusted in counts:
            raw_share = n_raw / all_raw
            trusted_share = (n_trusted + n_buckets * raw_share) / (
                all_trusted + n_buckets
            )
            log_ratios[bucket] = round(math.log(trusted_share / raw_share), 6)
        return cls(tuple(log_ratios))

    def judge(self, docs: DataFrame, threshold: float = -0.25) -> DataFrame:
        """Add the columns of `with_base_rules`, `log_ratio` and `kept`, without a shuffle.

        A document is kept if it passes the base rules and its `log_ratio`, in nats per n-gram, is
        `threshold` or more. Ordinary text in a mostly clean corpus scores about 0, so the default
        leaves it a margin. A text without tokens scores 0. Equal texts get equal verdicts.
        """
        # One JSON literal, folded when the plan is made, rather than an expression per bucket.
        ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")

        def token_ratio(token: Column, following: Column) -> Column:
            unigram, bigram = _ngram_buckets(token, following, len(self.log_ratios))
            return ratios[unigram] + ratios[bigram]

        name = unique_column_name("tokens", docs)
        tokens = col(name)
        by_token = zip_with(tokens, _shift_left(tokens), token_ratio)
        total = aggregate(by_token, lit(0.0), lambda so_far, ratio: so_far + ratio)
        scored = _with_columns_no_inline(
            with_base_rules(docs).withColumn(name, _tokenize()),
            {"log_ratio": total / greatest(2 * size(tokens), lit(1))},
        )
        kept = ~col("base_failed") & (col("log_ratio") >= threshold)
        return scored.drop(name).withColumn("kept", kept)

    def keep_good(self, docs: DataFrame, threshold: float = -0.25) -> DataFrame:
        """The rows, unchanged, that `judge` keeps."""
        judged = self.judge(docs.select(struct("*").alias("row"), "text"), threshold)
        return judged.filter("kept").select("row.*")
