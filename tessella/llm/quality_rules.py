"""Rules that reject low-quality documents: counts over the text, then its n-gram perplexity.

A document fails the base rules when it has fewer than 20 words, or when over 30 % of its words
lie in passages of 8 words that repeat within it.  The others are scored by a character n-gram
model of their language and rejected when their perplexity lies outside the band that is usual for
that language: above it for text unlike the language (symbol tables, words in no order, another
language), below it for text that says the same thing over and over.

Every language has a model and a band of its own, and documents without a language share one.  The
models count all documents.  The corpus is cut into halves by a hash of the text, and each half is
scored by what the other taught, so no document vouches for itself or for its exact copies.

The most frequent n-grams, at most two million, go to every task as sorted arrays.  Documents meet the
probabilities of all others in a join.

Null and empty texts have no words and fail the base rules.  Repeated rows and repeated ids are
judged row by row.  A very long text is one row of n-grams, about as large as the text.  An empty table gives
an empty result.  Extra columns are ignored by ``judge_documents`` and kept by ``keep_good``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import char_model
from .common import discard, land, map_batches, row_key, table
from .text_stats import text_counts

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: n-grams that go to every task, 16 bytes each
COMMON = 2_000_000
#: widths of the perplexity band below and above the median, in standard deviations
LOWER_WIDTH, UPPER_WIDTH = 4.0, 4.0
#: documents' worth of trust in the spread that languages have on average, for languages with few
PRIOR_DOCUMENTS = 20
OTHER = ""
SCORE_SCHEMA = ("id bigint, row bigint, doc_id bigint, language string, half int, n_words bigint, word_chars bigint, "
                "n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, n_chars bigint, "
                "nats double, squares double, rare array<bigint>")
_COUNT_CHUNK = 4_000_000


def base_failed(n_words: int, n_repeat_words: int) -> bool:
    """Too short, or too much of the text repeats itself."""
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def _half(text: str) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) & 1


def count_ngrams(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(language, half, gram, n, uses) over all documents, for the model that scores each half.

    ``n`` counts an n-gram in the other half, from which that model learns, and ``uses`` in the half itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[str, int], list[np.ndarray]] = {}
        size = 0

        def settle() -> Iterator[pa.RecordBatch]:
            for (language, half), codes in waiting.items():
                grams, n = np.unique(np.concatenate(codes), return_counts=True)
                none = np.zeros(len(n), np.int64)
                yield pa.RecordBatch.from_pydict({
                    "language": pa.array([language] * len(grams), pa.string()), "gram": grams,
                    "first": none if half else n, "second": n if half else none})
            waiting.clear()

        for batch in batches:
            for t, l in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if t:
                    waiting.setdefault((l or OTHER, _half(t)), []).append(char_model.ngram_codes(t))
                    size += len(t)
                if size >= _COUNT_CHUNK:
                    yield from settle()
                    size = 0
        yield from settle()

    counts = (map_batches(documents.select(text, lang), count, "language string, gram bigint, first bigint, second bigint")
              .groupBy("language", "gram").agg(F.sum("first").alias("first"), F.sum("second").alias("second")))
    views = F.inline(F.array(F.struct(F.lit(0).alias("half"), F.col("second").alias("n"), F.col("first").alias("uses")),
                             F.struct(F.lit(1).alias("half"), F.col("first").alias("n"), F.col("second").alias("uses"))))
    return counts.select("language", "gram", views)


def fit_models(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(language, half, gram, nats, uses): the surprise of every n-gram in the documents of each half."""
    counts = land(count_ngrams(documents, text, lang), "ngrams")
    models = land(char_model.fit(counts).where("uses > 0"), "surprises")
    discard(counts)
    return models


def common_ngrams(models: DataFrame) -> Any:
    """The common n-grams of each (language, half), broadcast as sorted arrays of n-grams and their surprises."""
    # at most 16 levels for every doubling of the uses
    level = F.floor(F.log2("uses") * 16)
    least, room = None, COMMON
    for row in models.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    rows = models.where(level >= F.lit(least)).select("language", "half", "gram", "nats").toArrow()
    grams, nats = rows["gram"].to_numpy(), rows["nats"].to_numpy()
    keys = rows.select(["language", "half"]).group_by(["language", "half"]).aggregate([])
    names, halves = rows["language"].combine_chunks().dictionary_encode(), rows["half"].to_numpy()
    codes, places = names.indices.to_numpy(), {name: k for k, name in enumerate(names.dictionary.to_pylist())}
    found = {}
    for key in keys.to_pylist():
        mine = np.flatnonzero((codes == places[key["language"]]) & (halves == key["half"]))
        mine = mine[np.argsort(grams[mine])]
        found[key["language"], key["half"]] = grams[mine], nats[mine]
    return models.sparkSession.sparkContext.broadcast(found)


def _look_up(codes: np.ndarray, common: tuple[np.ndarray, np.ndarray] | None) -> tuple[float, float, np.ndarray]:
    """(sum of surprises, sum of their squares, n-grams that are not common)."""
    codes = np.sort(codes)  # neighbours in the table are found fast
    if common is None:
        return 0.0, 0.0, codes
    grams, nats = common
    at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
    known = grams[at] == codes
    found = nats[at[known]]
    return float(found.sum()), float(found @ found), codes[~known]


def score_documents(documents: DataFrame, models: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> DataFrame:
    """Counts, base verdict and the mean surprise (nats a character) of every document, with its variance."""
    common = common_ngrams(models)
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "double": pa.float64(),
             "array<bigint>": pa.list_(pa.int64())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in SCORE_SCHEMA.split(", "))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, r, d, t, l in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words, chars, symbols, lines, repeated = text_counts(t)
                failed, language, half = base_failed(words, repeated), l or OTHER, _half(t or "")
                known = (None, None, None) if failed else _look_up(char_model.ngram_codes(t), common.value.get((language, half)))
                rows.append((i, r, d, language, half, words, chars, symbols, lines, repeated, failed, len(t or ""), *known))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    keyed = documents.select(F.monotonically_increasing_id().alias("id"), row_key(doc_id, text).alias("row"),
                             F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    scored = land(map_batches(keyed, score, SCORE_SCHEMA), "common-surprises")
    rare = (scored.select("id", "language", "half", F.explode("rare").alias("gram"))
            .join(models.select("language", "half", "gram", F.col("nats").alias("one")), ["language", "half", "gram"])
            .groupBy("id").agg(F.sum("one").alias("more"), F.sum(F.col("one") * F.col("one")).alias("more_squares")))
    mean = (F.col("nats") + F.coalesce("more", F.lit(0.0))) / F.col("n_chars")
    square = (F.col("squares") + F.coalesce("more_squares", F.lit(0.0))) / F.col("n_chars")
    return (scored.drop("rare").join(rare, "id", "left").withColumn("nats", mean)
            .withColumn("variance", square - F.col("nats") * F.col("nats")).drop("id", "half", "squares", "more", "more_squares"))


def _off_median() -> Column:
    """How far a document's surprise lies from its language's median, by the spread that its length leads to expect."""
    noise = F.col("one_char") / F.greatest(F.col("n_chars"), F.lit(1))
    return (F.col("nats") - F.col("median")) / F.sqrt(F.col("spread") * F.col("spread") + noise)


def fit_bands(scored: DataFrame) -> DataFrame:
    """(language, median, spread, one_char, unit): usual surprise, its spread between documents, variance of a character.

    The spread of a language with few documents leans on that of the others.  ``unit`` is the standard deviation
    of ``_off_median``, from its middle half, which documents unlike their language don't move.
    """
    judged = scored.where("nats is not null")
    found = land(judged.groupBy("language")
                 .agg(F.percentile_approx("nats", [0.25, 0.5, 0.75]).alias("q"), F.count(F.lit(1)).alias("n"),
                      F.percentile_approx("variance", 0.5).alias("one_char"))
                 .select("language", F.col("q")[1].alias("median"), "one_char", "n",
                         F.pow((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(2)).alias("square")), "bands")
    usual = found.agg(F.sum(F.col("square") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    square = (F.col("square") * F.col("n") + usual * PRIOR_DOCUMENTS) / (F.col("n") + PRIOR_DOCUMENTS)
    bands = found.select("language", "median", F.greatest(F.sqrt(square), F.lit(1e-3)).alias("spread"), "one_char")
    low, high = judged.join(bands, "language").agg(F.percentile_approx(_off_median(), [0.25, 0.75])).first()[0] or (0.0, 0.0)
    return bands.withColumn("unit", F.lit(max((high - low) / 1.349, 0.1)))


def with_verdict(scored: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``deviation`` (from the language's median, in standard deviations) and ``kept``."""
    usual = F.coalesce(F.col("deviation").between(-LOWER_WIDTH, UPPER_WIDTH), F.lit(True))
    return (scored.join(bands, "language", "left").withColumn("deviation", _off_median() / F.col("unit"))
            .withColumn("kept", ~F.col("base_failed") & usual))


def judge_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Fit models and bands on all of ``documents`` and judge each: one row a row, with its ``row_key`` as ``row``."""
    scored = land(score_documents(documents, fit_models(documents, text, lang), doc_id, text, lang), "perplexity")
    return with_verdict(scored, fit_bands(scored))


def keep_good(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``documents`` that the rules keep, with all their columns."""
    rejected = land(judge_documents(documents, doc_id, text, lang).where("not kept").select(F.col("row").alias("__rejected")), "rejected")
    return documents.join(rejected, row_key(doc_id, text) == F.col("__rejected"), "left_anti")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: its counts, whether the base rules failed it, and whether it is kept."""
    return judge_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "language", "nats", "deviation")
