"""Remove lines that repeat an earlier line of the corpus, allowing for one edited character.

The earliest occurrence by document id and line number stays.  A later line goes when an earlier one is equal, or, if the
longer of the two has ``EDITED_FROM`` characters or more, differs by one inserted, deleted or replaced character.
Digits are no typos: lines that differ in one of 0 to 9 both stay.  An earlier line counts even if it goes itself.

1. Lines are hashed, and equal lines become one with its earliest occurrence.
2. A single edit leaves the first or the last half of a line as it was.  Only lines that share a half with another line
   of nearly the same length go on.
3. Those emit their deletion neighbourhood as hashed keys: the line itself and the line without each of its characters.
   Equal keys meet.  Two lines that lack the same place are one replacement apart; a line that equals another
   without a place is one deletion apart.  Other meetings can be two edits apart and do not count.

At one key and place only as many lines can meet as there are characters, so no key is hot.  Every line counts, however
short, except empty ones, which always stay.  White space around a line does not count.  Null and empty
texts stay as they are.  Repeated rows are compared like any others: of equal rows all but one lose their lines, and rows
with the same id and text are told apart by nothing, so both keep them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_hash import SubstringHash, mix
from .common import discard, land, map_batches, row_key, table


#: least length of a line that may have an edit: one in ten characters
EDITED_FROM = 10


def _lines(text: str) -> list[tuple[int, int, int]]:
    """(number, start, end) of the lines that are not empty, without the white space around them."""
    out, start = [], 0
    for k, line in enumerate(text.split("\n")):
        body = line.strip()
        if body:
            begin = start + len(line) - len(line.lstrip())
            out.append((k, begin, begin + len(body)))
        start += len(line) + 1
    return out


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _half_keys(sums: SubstringHash, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Four keys a line; lines one edit apart have one in common."""
    keys = []
    for longer in (0, 1):  # lengths of the two lines differ by one at most: both know the greater one, or share theirs
        length = end - start + longer
        half = (length - 1) // 2
        tag = (length * 2).astype(np.uint64)
        keys += [mix(sums.of(start, start + half) + tag), mix(sums.of(end - half, end) + tag + np.uint64(1))]
    return np.stack(keys, axis=1).view(np.int64)


def _line_table(rows: DataFrame) -> DataFrame:
    """(row, doc_id, number, line, halves): every line that is not empty."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, numbers, hashes, halves = [], [], [], []
            for k, text in enumerate(batch.column(2).to_pylist()):
                found = np.array(_lines(text), np.int64)
                if len(found):
                    sums = SubstringHash(_codes(text))
                    of.append(np.full(len(found), k))
                    numbers.append(found[:, 0])
                    hashes.append(sums.of(found[:, 1], found[:, 2]))
                    halves.append(_half_keys(sums, found[:, 1], found[:, 2]))
            if of:
                at, keys = pa.array(np.concatenate(of)), np.concatenate(halves)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at),
                     pa.array(np.concatenate(numbers).astype(np.int32)), pa.array(np.concatenate(hashes).view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * 4, keys.ravel())],
                    ["row", "doc_id", "number", "line", "halves"])

    return map_batches(rows, find, "row bigint, doc_id bigint, number int, line bigint, halves array<bigint>")


def _neighbourhood(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """(key, place, line, first) for each line and each line without one place; place -1 is the line itself."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                spans = {k: (a, b) for k, a, b in _lines(text)}
                codes = _codes(text)
                sums = SubstringHash(codes)
                for w in wanted:
                    start, end = spans[w["number"]]
                    keys, places = sums.of(np.array([start]), np.array([end])), np.array([-1], np.int32)
                    if end - start >= EDITED_FROM:
                        typos = np.flatnonzero((codes[start:end] < ord("0")) | (codes[start:end] > ord("9")))
                        keys = np.concatenate([keys, sums.without_one(start, end)[typos]])
                        places = np.concatenate([places, typos.astype(np.int32)])
                    n = len(keys)
                    yield pa.RecordBatch.from_pydict({
                        "key": keys.view(np.int64), "place": places,
                        "line": np.full(n, w["line"]), "doc_id": pa.array([w["doc_id"]] * n, pa.int64()),
                        "row": np.full(n, w["row"]), "number": np.full(n, w["number"], np.int32)})

    by_text = lines.groupBy("row").agg(F.collect_list(F.struct("number", "line", "doc_id", "row")).alias("wanted"))
    return map_batches(rows.join(by_text.hint("shuffle_hash"), "row").select("text", "wanted"), emit,
                       "key bigint, place int, line bigint, doc_id bigint, row bigint, number int")


def _edited(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """(line): the lines with an earlier line one edit away."""
    halves = distinct.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b")
    close = halves.join(shared, "half").select("line").distinct()
    near = _neighbourhood(rows, distinct.join(close, "line").select("line", "first.*"))
    order = F.struct("doc_id", "row", "number")
    by_key, by_place = Window.partitionBy("key"), Window.partitionBy("key", "place")
    whole, shorter = F.when(F.col("place") < 0, order), F.when(F.col("place") >= 0, order)
    return (near.withColumn("order", order).repartition("key")
            .withColumn("replaced", F.min("order").over(by_place))
            .withColumn("other", F.when(F.col("place") < 0, F.min(shorter).over(by_key)).otherwise(F.min(whole).over(by_key)))
            .where((F.col("replaced") < F.col("order")) | (F.col("other") < F.col("order"))).select("line").distinct())


def removed_lines(rows: DataFrame) -> DataFrame:
    """(row, removed): the numbers, from 0, of the lines to remove from each text of (row, doc_id, text)."""
    lines = land(_line_table(rows), "lines")
    distinct = land(lines.groupBy("line").agg(F.min(F.struct("doc_id", "row", "number")).alias("first"),
                                              F.first("halves").alias("halves")), "distinct-lines")
    edited = land(_edited(rows, distinct), "edited-lines")
    known = distinct.select("line", "first").join(edited.withColumn("edited", F.lit(True)), "line", "left")
    late = F.struct("doc_id", "row", "number") > F.col("first")
    removed = land(lines.select("row", "doc_id", "number", "line").join(known, "line").where(late | F.col("edited"))
                   .groupBy("row").agg(F.collect_set("number").alias("removed")), "removed-lines")
    discard(lines, distinct, edited)
    return removed


def dedupe_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and two more columns: n_lines and n_removed."""
    row = row_key(doc_id, text)
    rows = documents.where(F.col(text).isNotNull()).select(
        row.alias("row"), F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    removed = removed_lines(rows).withColumnRenamed("row", "__row")
    lines = F.split(F.col(text), "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, k: ~F.array_contains("__removed", k)), "\n")
    joined = documents.withColumn("__row", row).join(
        removed.withColumnRenamed("removed", "__removed").hint("shuffle_hash"), "__row", "left")
    count = F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)).cast("bigint")
    return (joined.withColumn("n_lines", count)
            .withColumn("n_removed", F.greatest(F.size("__removed"), F.lit(0)).cast("bigint"))
            .withColumn(text, F.when(F.col("__removed").isNull(), F.col(text)).otherwise(left))
            .drop("__row", "__removed"))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that occur earlier in the corpus."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return dedupe_lines(documents).select("doc_id", "n_lines", "n_removed", "text")
