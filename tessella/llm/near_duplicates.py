"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Texts with equal shingle sets become one, so copies cost nothing further.
2. Each distinct text has a MinHash signature in ``TREES`` bands.  Texts meet where the hashed prefixes of a band are
   equal.  All texts use the same prefix length: the longest with which two texts at the threshold meet with a
   probability of ``RECALL`` or more.
3. Where texts meet, short sketches of their signatures discard pairs far below the threshold; connected
   texts form a candidate group.
4. Inside each group the shingle sets themselves are compared, all with all, as products of incidence
   matrices.  This gives exact links.

Meeting places and groups with more than ``BLOCK`` texts are split into blocks, and every pair of blocks is a unit of work
of its own, so no task holds a whole group.  Only counts and one tie per text leave a unit, never pairs.

Texts with fewer than five words have one shingle, the whole text.  Null texts and texts without words have
no links and a class of their own.  Repeated rows are copies of each other.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_hash import SubstringHash, mix
from .common import land, map_batches, row_key, table
from .components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES, DEPTH = 16, 8
RECALL = 0.999
#: texts in a block of a large group
BLOCK = 1_000
#: sketches of similar texts agree in fewer places than expected by at most this many standard deviations
SKETCH_WIDTH = 4.5
_rng = np.random.default_rng(41)
_FLIP = _rng.integers(0, 1 << 32, TREES * DEPTH, np.uint32)
_FACTOR = _rng.integers(0, 1 << 31, TREES * DEPTH, np.uint32) * np.uint32(2) + np.uint32(1)


def prefix_depth(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix with which two texts at the threshold meet in some band often enough."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** TREES < recall:
        depth -= 1
    return depth


def sketch_agreement(threshold: float = THRESHOLD) -> int:
    """The least number of places in which the sketches of two texts at the threshold agree."""
    places = TREES * DEPTH
    return max(0, int(places * threshold - SKETCH_WIDTH * (places * threshold * (1 - threshold)) ** 0.5))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; words are what white space separates."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, np.uint64)
    sums = SubstringHash(np.frombuffer(b" ".join(words), np.uint8))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(SHINGLE_WORDS, len(words)) - 1
    return np.unique(sums.of(starts[:len(words) - span], ends[span:]))


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash values of a set of shingles, one for each place of each band."""
    least = np.full(TREES * DEPTH, 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for part in range(0, len(short), 512):
        values = (short[part:part + 512, None] ^ _FLIP) * _FACTOR
        np.minimum(least, (values ^ (values >> np.uint32(15))).min(axis=0), out=least)
    return least


def _features(rows: DataFrame, depth: int) -> DataFrame:
    """(row, same, prefixes, sketch): ``same`` is equal for texts with equal shingle sets, null without words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = np.arange(TREES, dtype=np.uint64)
        for batch in batches:
            same, prefixes, sketches = [], [], []
            for text in batch.column(1).to_pylist():
                found = shingles(text)
                values = signature(found)
                label = mix(tree + np.uint64(1))
                for level in values.reshape(TREES, DEPTH).T[:depth]:
                    label = mix(label + level)
                whole = np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)])
                same.append(whole.tobytes() if len(found) else None)
                prefixes.append(label.view(np.int64))
                sketches.append(mix(values.astype(np.uint64)).astype(np.uint8).tobytes())
            if same:
                flat = pa.array(np.concatenate(prefixes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(same, pa.binary()),
                     pa.ListArray.from_arrays(np.arange(len(same) + 1, dtype=np.int32) * TREES, flat),
                     pa.array(sketches, pa.binary())], ["row", "same", "prefixes", "sketch"])

    return map_batches(rows.select("row", "text"), compute,
                       "row bigint, same binary, prefixes array<bigint>, sketch binary")


def _units(members: DataFrame, group: str, block: int) -> DataFrame:
    """Deal the members of each group with two or more into units: (unit, low, high, side, row).

    A group of up to ``block`` members is one unit.  A larger one has a unit for every pair of its blocks, in
    which only members of different sides are compared, and one for each block by itself.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    dealt = (members.join(sizes, group).withColumn("side", F.pmod(F.xxhash64("row"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return dealt.select(F.col(group).alias("unit"), F.least("side", "other").alias("low"),
                        F.greatest("side", "other").alias("high"), "side", "row")


def _by_unit(units: DataFrame, function: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each unit."""
    names = ("unit", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            marks = np.stack([batch.column(k).to_numpy() for k in names])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:], strict=False):
                unit = tuple(marks[:, a])
                if unit != current and waiting:
                    yield function(pa.Table.from_batches(waiting))
                    waiting = []
                current = unit
                waiting.append(batch.slice(a, b - a))
        if waiting:
            yield function(pa.Table.from_batches(waiting))

    return map_batches(units.repartition(*names).sortWithinPartitions(*names), run, schema)


def _tie_similar(threshold: float) -> Callable[[pa.Table], pa.RecordBatch]:
    """Ties that connect all texts of a unit whose sketches agree often enough, directly or by way of others."""
    least = sketch_agreement(threshold)

    def tie(unit: pa.Table) -> pa.RecordBatch:
        rows = unit.column("row").to_numpy()
        sketches = np.frombuffer(b"".join(unit.column("sketch").to_pylist()), np.uint8).reshape(len(rows), -1)
        left, a, b = np.arange(len(rows)), [], []
        while len(left) > 1:
            front, left = [left[0]], left[1:]
            while front and len(left):
                k = front.pop()
                near = (sketches[left] == sketches[k]).sum(axis=1) >= least
                met, left = left[near], left[~near]
                front += met.tolist()
                a += [rows[k]] * len(met)
                b += rows[met].tolist()
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return tie


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    values, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, of = values[order], of[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1  # a shingle of one set alone is shared by none
    column, of = np.unique(column[often], return_inverse=True)[1], of[often]
    common = np.zeros((len(sets), len(sets)), np.float32)
    cuts = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + 4096, 4096))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        block = np.zeros((len(sets), 4096), np.float32)
        block[of[a:b], column[a:b] - 4096 * k] = 1
        common += block @ block.T
    return common


def _link_exactly(threshold: float) -> Callable[[pa.Table], pa.RecordBatch]:
    def link(unit: pa.Table) -> pa.RecordBatch:
        # rows that repeat in the corpus arrive repeatedly
        unit = unit.take(np.unique(unit.column("row").to_numpy(), return_index=True)[1])
        rows, side, copies = (unit.column(k).to_numpy() for k in ("row", "side", "copies"))
        sets = [np.frombuffer(s, np.uint64) for s in unit.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        common = _shared(sets)
        linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        if unit.column("low")[0].as_py() != unit.column("high")[0].as_py():
            linked &= side[:, None] != side
        links = linked @ copies.astype(np.float64)
        root = np.arange(len(rows))
        while True:  # least label in reach, until none changes
            least = np.minimum(root, np.where(linked, root, len(rows)).min(axis=1))
            if (least == root).all():
                break
            root = least
        return pa.RecordBatch.from_pydict({"row": rows, "links": links.astype(np.int64), "tie": rows[root]})

    return link


def _with_shingles(rows: DataFrame, units: DataFrame) -> DataFrame:
    """Add the shingle set of each text to the units it takes part in."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t).tobytes() for t in batch.column(0).to_pylist()]
            if sets:
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sets, pa.binary())], names)

    names = ["unit", "low", "high", "side", "row", "copies", "shingles"]
    return map_batches(rows.join(units.hint("shuffle_hash"), "row").select("text", *names[:-1]), compute,
                       "unit bigint, low int, high int, side int, row bigint, copies bigint, shingles binary")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """Per document: doc_id, class_id, n_links, row and first.

    ``class_id`` is the least id of all documents that links connect, and ``n_links`` counts the documents
    with a similarity of at least ``threshold``.  ``row`` identifies the document's row, and ``first`` says whether it is
    the one that stands for its class.
    """
    rows = (documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .withColumn("row", row_key("doc_id", "text")))
    features = land(_features(rows, prefix_depth(threshold, recall)), "features")
    texts = land(features.where("same is not null").groupBy("same")
                 .agg(F.min(F.struct("row", "prefixes", "sketch")).alias("one"), F.count(F.lit(1)).alias("copies"))
                 .select("same", "copies", "one.*"), "texts")
    met = _units(texts.select("row", F.explode("prefixes").alias("prefix")), "prefix", BLOCK)
    ties = _by_unit(met.join(texts.select("row", "sketch"), "row"), _tie_similar(threshold), "a bigint, b bigint")
    groups = connected_components(ties)
    units = _units(groups.select(F.col("node").alias("row"), "root"), "root", BLOCK).join(
        texts.select("row", "copies"), "row")
    linked = land(_by_unit(_with_shingles(rows, units), _link_exactly(threshold),
                           "row bigint, links bigint, tie bigint"), "links")
    roots = connected_components(linked.select(F.col("row").alias("a"), F.col("tie").alias("b")))
    counted = linked.groupBy("row").agg(F.sum("links").alias("links"))
    classes = land(texts.select("same", "copies", "row").join(counted, "row", "left")
                   .join(roots.withColumnRenamed("node", "row"), "row", "left")
                   .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                           F.coalesce("root", "row").alias("root")), "classes")
    placed = (rows.select("doc_id", "row").join(features.select("row", "same").distinct(), "row")
              .join(classes, "same", "left").withColumn("root", F.coalesce("root", "row")))
    least = placed.groupBy("root").agg(F.min(F.struct("doc_id", "row")).alias("least"))
    return placed.join(least, "root").select(
        "doc_id", F.col("least.doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "row",
        (F.col("row") == F.col("least.row")).alias("first"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class and the number of links of every document."""
    return near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")
