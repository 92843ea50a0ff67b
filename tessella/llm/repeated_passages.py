"""Remove every passage of a given length that also occurs elsewhere in the corpus.

The result is that of sorting all suffixes by their first ``window`` bytes and removing what groups of
equal suffixes cover.  The sort goes by most significant digits and drops a suffix as soon as no other shares
its digits so far:

1. The first digit is the suffix's anchor: among all runs of ``GRAM`` bytes within its first
   ``window`` bytes, the one with the least hash, and its distance.  Equal windows have equal anchors, and
   neighbouring suffixes mostly share one, so one row per anchor (one for every 70 bytes or so) stands
   for all suffixes that it begins.  Anchors that occur once in the corpus are done.
2. The surroundings of an occurrence are the bytes of all suffixes that it stands for.  Occurrences with equal
   surroundings form one class.  All suffixes of a class with two or more members are repeated.  Where an anchor occurs in several classes, one member of each sends its
   surroundings, and their suffixes are sorted by further digits of ``DIGIT`` bytes, up to ``window``.
3. An anchor with more than ``STEP_ROWS`` classes, such as a sentence that a large part of the corpus shares, is spread
   over all tasks.  Its classes are cut into pieces of neighbouring suffixes, ``PIECES`` long in turn.  Equal pieces are
   repeated throughout, and only one of them is cut further, if other pieces hold the bytes that all its suffixes have
   in common.  So a class mostly goes on with the one piece in which a repeated passage ends.

Since a class counts once, thousands of copies of a text cost no more than two.  Windows overlap when they share
an anchor, so what an occurrence removes is one span.

Null texts count as empty, and texts shorter than the window lose nothing.  Repeated rows and ids are separate
texts: each is a repeat of the other.  Matches never cross texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_hash import SubstringHash, mix
from .common import discard, land, map_batches, row_key, table

WINDOW = 200
GRAM = 64
DIGIT = 50
#: surroundings that one step of a task sorts together; anchors with more are spread over tasks
STEP_ROWS = 4_000
#: neighbouring suffixes in a piece of a spread anchor's surroundings; each length divides the one before
PIECES = (35, 7, 1)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def anchors(text: bytes, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """(position, bytes before, bytes after, anchor hash, surroundings hash) of the anchors of all windows.

    The bytes before and after are those of the windows that the anchor stands for.
    """
    n, reach = len(text), window - GRAM
    if n < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = SubstringHash(np.frombuffer(text, np.uint8))
    at = np.arange(n - GRAM + 1)
    grams = sums.of(at, at + GRAM)
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    chosen = (_sliding_min(ranked, reach + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    end = np.append(first[1:], len(chosen)) - 1 + window
    at = chosen[first]
    before, after = at - first, end - at - GRAM
    around = sums.of(first, end) + (before * (reach + 1) + after).astype(np.uint64)
    return at, before, after, grams[at].view(np.int64), mix(around).view(np.int64)


def _padded_sums(before: np.ndarray, after: np.ndarray, around: list[bytes], reach: int) -> SubstringHash:
    """Hashes over surroundings laid out so that every anchor begins at ``reach``."""
    padded = b"".join(bytes(reach - b) + t + bytes(reach - a) for b, a, t in zip(before, after, around, strict=True))
    return SubstringHash(np.frombuffer(padded, np.uint8).reshape(len(around), -1))


def repeated_offsets(keys: np.ndarray, before: np.ndarray, after: np.ndarray, around: list[bytes],
                     window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each surroundings: the least and greatest distance from a repeated suffix to the anchor, or -1.

    Sorts the suffixes of all surroundings by digits of ``DIGIT`` bytes; those left after the last digit are equal
    to another one over the whole window.
    """
    reach = window - GRAM
    sums = _padded_sums(before, after, around, reach)
    distance = np.arange(reach + 1)
    row, far = np.nonzero((distance <= before[:, None]) & (distance >= reach - after[:, None]))
    group = mix(keys.view(np.uint64))[row] + far.astype(np.uint64)
    for start in range(0, window, DIGIT):
        begin = reach - far + start
        group = mix(group + np.uint64(start + 1)) ^ sums.of(begin, begin + min(DIGIT, window - start), row)
        ordered = np.sort(group)
        shared = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(shared):
            row = far = row[:0]
            break
        place = np.minimum(np.searchsorted(shared, group), len(shared) - 1)
        left = shared[place] == group
        row, far, group = row[left], far[left], group[left]
    least, most = np.full(len(around), window), np.full(len(around), -1)
    np.minimum.at(least, row, far)
    np.maximum.at(most, row, far)
    return np.where(most < 0, -1, least), most


def _anchor_table(rows: DataFrame, window: int) -> DataFrame:
    """(row, at, before, after, key, around): every anchor of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            found = [anchors(t, window) for t in texts]
            if not found:
                continue
            at, before, after, key, around = (np.concatenate(c) for c in zip(*found, strict=True))
            row = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_pydict({
                "row": row, "at": at.astype(np.int32), "before": before.astype(np.int16),
                "after": after.astype(np.int16), "key": key, "around": around})

    return map_batches(rows, find, "row bigint, at int, before smallint, after smallint, key bigint, around bigint")


def _surroundings(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes around the wanted anchors: (key, around, before, after, spread, bytes)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1)
            flat, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
            at, before, after = (flat.field(k).to_numpy().tolist() for k in ("at", "before", "after"))
            of = np.repeat(np.arange(len(texts)), sizes).tolist()
            parts = [texts[i][p - b:p + GRAM + a] for i, p, b, a in zip(of, at, before, after, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(flat.field(k) for k in ("key", "around", "before", "after", "spread")), pa.array(parts, pa.binary())],
                ["key", "around", "before", "after", "spread", "bytes"])

    by_text = wanted.groupBy("row").agg(
        F.collect_list(F.struct("at", "key", "around", "before", "after", "spread")).alias("found"))
    return map_batches(rows.join(by_text, "row").select("text", "found"), cut,
                       "key bigint, around bigint, before smallint, after smallint, spread boolean, bytes binary")


def _compare(surroundings: DataFrame, window: int) -> DataFrame:
    """(key, around, least, most) of the surroundings that share a window with others of the same anchor."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        key, around, before, after = (rows.column(k).to_numpy() for k in ("key", "around", "before", "after"))
        least, most = repeated_offsets(key, before.astype(np.int64), after.astype(np.int64),
                                       rows.column("bytes").to_pylist(), window)
        hit = most >= 0
        return pa.RecordBatch.from_pydict({"key": key[hit], "around": around[hit],
                                           "least": least[hit].astype(np.int32), "most": most[hit].astype(np.int32)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) < STEP_ROWS:
                continue
            rows = pa.Table.from_batches(waiting)
            keys = rows.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on in the next batch
            if whole:
                yield settle(rows.slice(0, whole))
                waiting = rows.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    # equal rows of the corpus send equal surroundings; one of them is enough
    ordered = surroundings.repartition("key").dropDuplicates(["key", "around"]).sortWithinPartitions("key")
    return map_batches(ordered, compare, "key bigint, around bigint, least int, most int")


def _common_parts(surroundings: DataFrame, window: int, near: int) -> DataFrame:
    """(key, around, least, most, part, whole): the pieces of ``near`` neighbouring suffixes.

    ``part`` is the hash of the bytes that all suffixes of a full piece hold, ``whole`` of those that any of this one holds.
    Only suffixes from ``least`` to ``most`` bytes before the anchor count.
    """
    reach = window - GRAM

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.arange(0, reach + 1, near)
        last = np.minimum(first + near - 1, reach)
        for batch in batches:
            if not batch.num_rows:
                continue
            key, around, before, after, least, most = (batch.column(k).to_numpy().astype(np.int64) for k in range(6))
            sums = _padded_sums(before, after, batch.column(6).to_pylist(), reach)
            low = np.maximum(first, np.maximum(least, reach - after)[:, None])
            high = np.minimum(last, np.minimum(most, before)[:, None])
            row, of = np.nonzero(low <= high)
            part = mix(mix(key.view(np.uint64))[row] + first[of].astype(np.uint64))
            part ^= sums.of(reach - first[of], reach + window - last[of], row)
            low, high = low[row, of], high[row, of]
            whole = mix(part + (low * (reach + 1) + high).astype(np.uint64)) ^ sums.of(reach - high, reach + window - low, row)
            yield pa.RecordBatch.from_pydict({
                "key": key[row], "around": around[row], "least": low.astype(np.int32), "most": high.astype(np.int32),
                "part": part.view(np.int64), "whole": mix(whole).view(np.int64)})

    return map_batches(surroundings.select("key", "around", "before", "after", "least", "most", "bytes"), emit,
                       "key bigint, around bigint, least int, most int, part bigint, whole bigint")


def _compare_spread(surroundings: DataFrame, window: int) -> DataFrame:
    """What ``_compare`` finds, for anchors with any number of surroundings."""
    # equal rows of the corpus send equal surroundings; one of them is enough
    surroundings = land(surroundings.dropDuplicates(["key", "around"]), "spread")
    left = surroundings.withColumn("least", F.lit(0)).withColumn("most", F.lit(window - GRAM))
    repeated, landed = [], [surroundings]
    for near in PIECES:
        pieces = land(_common_parts(left, window, near), "pieces")
        kinds = land(pieces.groupBy("part", "whole").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("around")), "kinds")
        landed += [pieces, kinds]
        repeated.append(pieces.join(kinds.where("n > 1").select("whole"), "whole", "left_semi"))
        # one piece of each kind goes on where another kind has the same part
        several = kinds.groupBy("part").count().where("count > 1")
        further = pieces.join(kinds.join(several, "part", "left_semi").select("whole", "around"), ["whole", "around"], "left_semi")
        left = surroundings.join(further.select("key", "around", "least", "most"), ["key", "around"])
    found = land(reduce(DataFrame.union, repeated).groupBy("key", "around")
                 .agg(F.min("least").alias("least"), F.max("most").alias("most")), "shared-parts")
    discard(*landed)
    return found


def repeated_spans(rows: DataFrame, window: int = WINDOW) -> DataFrame:
    """(row, spans): the parts of each text of (row, text) that lie in repeated windows, maybe overlapping."""
    found = land(_anchor_table(rows, window), "anchors")
    classes = (found.groupBy("key", "around")
               .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "at", "before", "after")).alias("one"))
               .withColumn("classes", F.count(F.lit(1)).over(Window.partitionBy("key"))))
    open_classes = land(classes.where("n > 1 or classes > 1").select("key", "around", "n", "classes", "one.*"), "classes")
    spread = F.col("classes") > STEP_ROWS
    around = land(_surroundings(rows, open_classes.where("classes > 1").withColumn("spread", spread)), "surroundings")
    compared = land(_compare(around.where("not spread").drop("spread"), window), "compared")
    if not open_classes.where(spread).isEmpty():
        compared = compared.union(_compare_spread(around.where("spread").drop("spread"), window))
    # classes with several members are repeated throughout; the others where a comparison found it
    several = found.join(open_classes.where("n > 1").select("key", "around"), ["key", "around"], "left_semi").select(
        "row", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + GRAM + F.col("after")).alias("end"))
    single = open_classes.where("n = 1").join(compared, ["key", "around"]).select(
        "row", (F.col("at") - F.col("most")).alias("start"), (F.col("at") - F.col("least") + window).alias("end"))
    spans = several.where(F.col("end") - F.col("start") >= window).union(single)
    return spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   with_kept: bool = True) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept, the bytes that remain.

    Without ``with_kept`` the remaining bytes are only counted and hashed; ``kept`` is null.
    """
    rows = (documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .withColumn("row", row_key("doc_id", "text")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            ids, texts, spans = batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)
            for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
                merged = _merged(s)
                edges = [0, *(x for span in merged for x in span), len(t)]
                kept = b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(t), len(t) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept if with_kept else None))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    joined = rows.join(repeated_spans(rows.select("row", "text"), window), "row", "left").select("doc_id", "text", "spans")
    return map_batches(joined, remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                                       "kept_sha256 string, kept binary")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing all repeated passages of 200 bytes leaves of every document."""
    return remove_repeats(table(spark, data_dir, "documents"), with_kept=False).drop("kept")
