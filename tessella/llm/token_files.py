"""Token ids of a corpus as flat binary files, in document order.

Layout: a folder of parts in ascending document id.  Each part has three files: ``.tokens``, the ids
of its documents one after the other as little-endian unsigned integers (16 bits when the
vocabulary fits, else 32); ``.offsets``, 64-bit unsigned positions within the part, one more than
it has documents; and ``.ids``, the 64-bit document ids.  The parts table (Parquet, one row a part)
names the files and counts their documents and tokens; the sum over the parts before it is a part's base.

Tasks write files under names of their own and report them in the parts table, so a repeated
or lost task leaves at most an unused file.  On a local or mounted folder readers map the files into memory.

Null texts have no ids but the end id.  Documents without an id come first.  Repeated ids
are separate documents, ordered by text.  An empty table gives no parts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import fresh_folder, land, map_batches, table
from .word_cache import ByteBpeEncoder

PART_SCHEMA = "part int, name string, n_docs bigint, n_null_ids bigint, n_tokens bigint, width int"
END_ID = 2


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else "file://" + folder)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, write the files to ``folder`` and return the parts table."""
    system, root = _open(folder)
    system.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        name = uuid.uuid4().hex
        offsets, ids, nulls = array("Q", [0]), array("q"), 0
        encoder = None
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if encoder is None:
                encoder = ByteBpeEncoder(tokenizer)
                end = np.array([end_id], encoder.dtype).tobytes()
                out = store.open_output_stream(f"{base}/{name}.tokens")
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = encoder.encode(t)
                out.write(tokens.tobytes() + end)
                offsets.append(offsets[-1] + len(tokens) + 1)
                ids.append(i or 0)
                nulls += i is None
        if out is None:
            return
        out.close()
        for kind, values in (("offsets", offsets), ("ids", ids)):
            with store.open_output_stream(f"{base}/{name}.{kind}") as f:
                f.write(np.asarray(values).astype(f"<{values.typecode.replace('Q', 'u8').replace('q', 'i8')}").tobytes())
        yield pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "name": name, "n_docs": len(ids), "n_null_ids": nulls,
            "n_tokens": offsets[-1], "width": encoder.dtype.itemsize}], _part_arrow())

    ordered = (documents.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    return land(map_batches(ordered, write, PART_SCHEMA), "token-parts")


def _part_arrow() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()),
                      ("n_null_ids", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())])


class TokenPart:
    """One part, mapped into memory where the folder is local and read once elsewhere."""

    def __init__(self, folder: str, name: str, width: int):
        self._system, root = _open(folder)
        self._stem = f"{root}/{name}"
        self.tokens = self._array("tokens", f"<u{width}")
        self.offsets = self._array("offsets", "<u8").astype(np.int64)
        self.ids = self._array("ids", "<i8")

    def _array(self, kind: str, dtype: str) -> np.ndarray:
        path = f"{self._stem}.{kind}"
        if isinstance(self._system, fs.LocalFileSystem) and os.path.getsize(path):
            return np.memmap(path, dtype, "r")
        with self._system.open_input_stream(path) as f:
            return np.frombuffer(f.read(), dtype)

    def __len__(self) -> int:
        return len(self.ids)

    def document(self, k: int) -> np.ndarray:
        """The ids of the part's document ``k``."""
        return self.tokens[self.offsets[k]:self.offsets[k + 1]]


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.

    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.  The parts
    table has one row per written file, so its prefix sums are made on the driver.
    """
    rows = parts.orderBy("part").collect()
    bases = accumulate((r["n_tokens"] for r in rows), initial=0)
    listed = [(r["name"], r["width"], r["n_null_ids"], base) for r, base in zip(rows, bases, strict=False)]
    spark = parts.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = TokenPart(folder, row["name"], row["width"])
                crc = [zlib.crc32(part.document(k).astype("<u4").tobytes()) for k in range(len(part))]
                missing = np.arange(len(part)) < row["n_null_ids"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(part.ids.astype(np.int64), mask=missing),
                    "start": part.offsets[:-1] + row["base"], "n_tokens": np.diff(part.offsets),
                    "ids_crc32": pa.array(crc, pa.int64())})

    plan = spark.createDataFrame(listed, "name string, width int, n_null_ids bigint, base bigint")
    return map_batches(plan.repartition(max(1, len(listed))), read,
                       "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids as binary files, then describe each document from the files.

    ``tokenizer`` is a byte-level BPE file, by default the one in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_folder(spark, "tokens")
    parts = write_token_files(table(spark, data_dir, "documents"), folder, tokenizer)
    return read_token_files(parts, folder)
