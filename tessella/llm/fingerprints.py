"""Fingerprints of documents that tell how much two versions share.

A text is cut into passages: at line ends, and within lines after words whose hash says so, every four words
or so, so that an edit changes only the passages it touches.  Longer runs without white space, as in Chinese or Thai, are
cut into words by their content.  The fingerprint is an invertible Bloom lookup
table of the passages' digests: each digest is added to three cells, which keep a count, the digests' XOR and a check.
Subtracting two fingerprints cancels what the versions share; peeling cells with a single digest
then recovers the digests that differ.  When more differ than the cells can hold, peeling gets stuck, and both
versions are sketched again with four times the cells, until it succeeds.  ``compare_fingerprints`` does the first try
from two stored fingerprints alone.

Null texts count as empty; two empty texts are alike.  Documents with equal ids are ordered by a hash of their text.  In a table of
one document the next document is the document itself.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_hash import SubstringHash, mix
from .common import land, map_batches, table

#: cells of the fingerprint that is kept; three parts of equal size
CELLS = 24
PASSAGE_WORDS = 4
#: documents whose sketches a task handles together
STEP_ROWS = 200
#: bytes of a run that is cut further, bytes that decide on a cut, and one cut in so many characters
LONG_RUN, CUT_BYTES, CUT_EVERY = 48, 6, 8
#: a cell as it is stored
_CELL = np.dtype([("count", "<u2"), ("key", "<u8"), ("check", "<u2")])
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def passage_digests(text: str) -> np.ndarray:
    """Sorted distinct digests of the passages of a text."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = SubstringHash(data)
    if (ends - starts > LONG_RUN).any():
        characters = np.flatnonzero(data & 0xC0 != 0x80)
        run = np.searchsorted(starts, characters, "right") - 1
        inside = (run >= 0) & (characters - starts[run] >= CUT_BYTES) & (characters < ends[run]) & (ends - starts > LONG_RUN)[run]
        cuts = characters[inside]
        cuts = cuts[sums.of(cuts - CUT_BYTES, cuts) % np.uint64(CUT_EVERY) == 0]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    last = sums.of(starts, ends) % np.uint64(PASSAGE_WORDS) == 0
    last[:-1] |= np.diff(np.searchsorted(np.flatnonzero(data == 10), starts)) > 0
    last[-1] = True
    stop = np.flatnonzero(last)
    first = np.concatenate([[0], stop[:-1] + 1])
    return np.unique(sums.of(starts[first], ends[stop]))


@dataclass
class Sketches:
    """Invertible Bloom lookup tables of several sets side by side; set ``k`` has ``sizes[k]`` cells."""

    sizes: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    checks: np.ndarray

    @classmethod
    def empty(cls, sizes: np.ndarray) -> Sketches:
        total = int(sizes.sum())
        return cls(sizes, *(np.zeros(total, kind) for kind in (np.int64, np.uint64, np.uint64)))

    def add(self, digests: np.ndarray, of: np.ndarray, sign: np.ndarray) -> None:
        """Put digests into the cells of their sets, or take them out where ``sign`` is -1."""
        third = (self.sizes // 3)[of]
        start = (np.cumsum(self.sizes) - self.sizes)[of]
        check = mix(digests)
        for k in range(3):
            cell = start + third * k + (mix(digests + np.uint64(k + 1)) % third.astype(np.uint64)).astype(np.int64)
            np.add.at(self.counts, cell, sign)
            np.bitwise_xor.at(self.keys, cell, digests)
            np.bitwise_xor.at(self.checks, cell, check)

    def peel(self, check_bits: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(digests, their sets, sets that got stuck); takes out every digest that is alone in a cell, until none is.

        ``check_bits`` says how many low bits of the checks are known.
        """
        known = np.uint64((1 << check_bits) - 1)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        found, of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        while True:
            alone = np.flatnonzero(np.abs(self.counts) == 1)
            alone = alone[(mix(self.keys[alone]) ^ self.checks[alone]) & known == 0]
            if not len(alone):
                break
            # a digest can be alone in several of its cells
            alone = alone[np.unique(self.keys[alone] + mix(owner[alone].astype(np.uint64)), return_index=True)[1]]
            found.append(self.keys[alone])
            of.append(owner[alone])
            self.add(found[-1], of[-1], -self.counts[alone])
        stuck = np.unique(owner[(self.counts != 0) | (self.keys != 0)])
        return np.concatenate(found), np.concatenate(of), stuck

    def stored(self) -> list[bytes]:
        """Each set as bytes: the number of its digests, and its cells with the low 16 bits of count and check."""
        ends, cells = np.cumsum(self.sizes), np.zeros(len(self.counts), _CELL)
        cells["count"], cells["key"], cells["check"] = self.counts & 0xFFFF, self.keys, self.checks & np.uint64(0xFFFF)
        return [np.array(self.counts[a:b].sum() // 3, "<u4").tobytes() + cells[a:b].tobytes()
                for a, b in zip(ends - self.sizes, ends, strict=True)]


def compare_fingerprints(a: str, b: str) -> float | None:
    """The likeness of two fingerprints in base64, from 0 to 1; None if more differs than their cells can tell."""
    stored = [base64.b64decode(x) for x in (a, b)]
    total = sum(int(np.frombuffer(x, "<u4", 1)[0]) for x in stored)
    own, other = (np.frombuffer(x, _CELL, offset=4) for x in stored)
    counts = (own["count"].astype(np.int64) - other["count"]).astype(np.int16).astype(np.int64)
    rest = Sketches(np.array([len(own)]), counts, own["key"] ^ other["key"], (own["check"] ^ other["check"]).astype(np.uint64))
    found, _, stuck = rest.peel(16)
    return None if len(stuck) else float(1 - len(found) / total) if total else 1.0


def sketch(sets: list[np.ndarray], cells: int = CELLS) -> Sketches:
    """The sketches of several sets of digests."""
    out = Sketches.empty(np.full(len(sets), cells))
    digests = np.concatenate([np.zeros(0, np.uint64), *sets])
    out.add(digests, np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.ones(len(digests), np.int64))
    return out


def differences(pairs: list[tuple[np.ndarray, np.ndarray]], cells: int = CELLS) -> list[np.ndarray]:
    """For each pair of versions, the digests that only one of them has, recovered from their subtracted sketches."""
    out: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(pairs)
    left = np.arange(len(pairs))
    while len(left):
        a, b = sketch([pairs[k][0] for k in left], cells), sketch([pairs[k][1] for k in left], cells)
        rest = Sketches(a.sizes, a.counts - b.counts, a.keys ^ b.keys, a.checks ^ b.checks)
        found, of, stuck = rest.peel()
        order = np.argsort(of, kind="stable")
        parts = np.split(found[order], np.searchsorted(of[order], np.arange(1, len(left))))
        for k in np.setdiff1d(np.arange(len(left)), stuck):
            out[left[k]] = parts[k]
        left, cells = left[stuck], cells * 4
    return out


def likeness(pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[float]:
    """For each pair of versions: from 0, no common passage, to 1, the same passages."""
    return [1 - len(d) / (len(a) + len(b)) if len(a) + len(b) else 1.0
            for (a, b), d in zip(pairs, differences(pairs), strict=True)]


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


#: digests and fingerprints are bytes until the end, when they become text
RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double")
_NAMES = [c.split()[0] for c in RESULT.split(", ")]


def _results(rows: list[tuple[int | None, str, np.ndarray]], following: list[tuple[str, np.ndarray]]) -> list[dict]:
    """Results of documents (id, text, digests), each with the text and digests of the next one."""
    versions = [edited(text, after) for (_, text, _), (after, _) in zip(rows, following, strict=True)]
    own, changed = [r[2] for r in rows], [passage_digests(v) for v in versions]
    columns = (
        [r[0] for r in rows], [len(r[1]) for r in rows],
        [hashlib.sha256(v.encode("utf-8", "surrogatepass")).digest() for v in versions],
        sketch(own).stored(), sketch(changed).stored(), likeness(list(zip(own, changed, strict=True))),
        likeness([(a, b) for a, (_, b) in zip(own, following, strict=True)]))
    return [dict(zip(_NAMES, row, strict=True)) for row in zip(*columns, strict=True)]


def fingerprint_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and its edited version, and compare it with that and with the next document.

    The next document is the one with the next lower id; after the last comes the first.  Documents are range-partitioned
    once.  Only the first and last document of each range leave their task with their text, to meet the
    neighbouring range.
    """
    schema = RESULT + ", part int, head string, tail string"
    arrow = pa.schema([(c.split()[0], {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "double": pa.float64(),
                                       "int": pa.int32()}[c.split()[1]]) for c in schema.split(", ")])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), None
        for batch in batches:
            for start in range(0, batch.num_rows, STEP_ROWS):
                ids, texts = (c.slice(start, STEP_ROWS).to_pylist() for c in batch.columns)
                rows = [(i, t, passage_digests(t)) for i, t in zip(ids, texts, strict=True)]
                if before is None:
                    yield pa.RecordBatch.from_pylist([{"part": part, "head": texts[0]}], arrow)
                else:
                    rows.insert(0, before)
                before = rows[-1]
                yield pa.RecordBatch.from_pylist(_results(rows[:-1], [r[1:] for r in rows[1:]]), arrow)
        if before is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "doc_id": before[0], "tail": before[1]}], arrow)

    def join_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            done = _results([(r["doc_id"], r["tail"], passage_digests(r["tail"])) for r in rows],
                            [(r["following"], passage_digests(r["following"])) for r in rows])
            yield pa.RecordBatch.from_pylist(done, pa.schema(list(arrow)[:len(_NAMES)]))

    ordered = (documents.select(F.col(doc_id).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               # ranges are found from a sample of their keys, so those hold no texts
               .withColumn("digest", F.xxhash64("text")).repartitionByRange(F.desc("id"), F.desc("digest"))
               .sortWithinPartitions(F.desc("id"), F.desc("digest")).select("id", "text"))
    walked = land(map_batches(ordered, walk, schema), "fingerprints")
    heads = walked.where("head is not null").select("part", "head")
    # one row per range: which range follows, the first one after the last
    following = heads.select("part").withColumn("next", F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy())))
    tails = (walked.where("tail is not null").select("part", "doc_id", "tail").join(following, "part")
             .join(heads.select(F.col("part").alias("next"), F.col("head").alias("following")), "next")
             .select("doc_id", "tail", "following"))
    done = walked.where("part is null").select(*_NAMES).union(map_batches(tails, join_ranges, RESULT))
    return done.withColumns({"edited_sha256": F.lower(F.hex("edited_sha256")), "fingerprint": F.base64("fingerprint"),
                             "edited_fingerprint": F.base64("edited_fingerprint")})


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprints of every document and its edited version."""
    return fingerprint_documents(table(spark, data_dir, "documents"))
