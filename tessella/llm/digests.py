"""SHA-256 of many pieces joined in order, without holding them together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import map_batches


def digest_in_order(pieces: DataFrame, key: str, order: str, piece: Column, separator: str, name: str) -> DataFrame:
    """(key, ``name``): the lowercase SHA-256 hex of each key's pieces, sorted by ``order`` and joined by ``separator``.

    The pieces of a key stream through one task that holds one Arrow batch of them, so a key may have any number.
    A null piece counts as empty.  An empty table gives no rows; a null key is a key of its own.
    """
    joint = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            keys, names, digests = batch.column(0).to_pylist(), [], []
            for k, part in zip(keys, batch.column(2).to_pylist(), strict=True):
                if running is None or k != current:
                    if running is not None:
                        names.append(current)
                        digests.append(running.hexdigest())
                    current, running = k, hashlib.sha256()
                else:
                    running.update(joint)
                running.update(part.encode("utf-8", "surrogatepass"))
            yield pa.record_batch([pa.array(names, batch.schema.field(0).type), pa.array(digests, pa.string())],
                                  names=[key, name])
        if running is not None:
            yield pa.record_batch([pa.array([current], batch.schema.field(0).type),
                                   pa.array([running.hexdigest()], pa.string())], names=[key, name])

    rows = pieces.select(key, F.col(order).alias("__order"), F.coalesce(piece, F.lit("")).alias("__piece"))
    kind = rows.schema[key].dataType.simpleString()
    return map_batches(rows.repartition(key).sortWithinPartitions(key, "__order"), digest, f"`{key}` {kind}, `{name}` string")
