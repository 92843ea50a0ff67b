"""From a crawled corpus to token ids: five stages, each written as Parquet and read by the next.

Every stage takes (spark, docs, data_dir) and works on all documents that the stage before it kept.  All but the last
return the columns of ``documents``; ``n_chars`` follows the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.common import land, row_key, table
from tessella.llm.line_dedup import dedupe_lines
from tessella.llm.near_duplicates import near_duplicates
from tessella.llm.quality_rules import keep_good
from tessella.llm.sentence_pieces import encode_documents
from tessella.llm.source_mix import mix_sources


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base rules or the perplexity band of their language reject."""
    return keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that occur earlier in the corpus, and documents of which nothing remains."""
    # columns of these names are the documents' own
    own = {c: f"__{c}" for c in ("n_lines", "n_removed") if c in docs.columns}
    left = dedupe_lines(docs.withColumnsRenamed(own)).where("n_removed = 0 or text rlike '\\\\S'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars"))
                               .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return left.drop(*own).withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id."""
    first = land(near_duplicates(docs).where("first").groupBy(F.col("row").alias("__row"))
                 .agg((F.count(F.lit(1)) > 1).alias("repeats")), "first-of-class")
    keyed = docs.withColumn("__row", row_key("doc_id", "text"))
    once = keyed.join(first.where("not repeats").hint("shuffle_hash"), "__row", "left_semi")
    # only rows that are there several times need a comparison of whole rows
    repeated = keyed.join(first.where("repeats"), "__row", "left_semi").dropDuplicates(["__row"])
    return once.unionByName(repeated).select(docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat every document as often as the mix of sources takes it; those that it never takes go."""
    passes = land(mix_sources(docs).where("passes > 0").groupBy(F.col("row").alias("__row"))
                  .agg(F.max("passes").alias("__passes")), "passes")
    return (docs.withColumn("__row", row_key("doc_id", "text")).join(passes.hint("shuffle_hash"), "__row")
            .withColumn("__pass", F.explode(F.sequence(F.lit(1), F.col("__passes").cast("int")))).select(docs.columns))


def encode_sentence_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, by the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix_to_target_weights),
    ("sentence pieces", encode_sentence_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
