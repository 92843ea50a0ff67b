"""The image store: a binary-file listing of ``<base>/<root>/<landmark_id>/<name>``.

Paths are parsed with Column expressions (either '/' or '\\' may separate the last
three parts).  Decoding runs in Arrow-batched pandas UDFs over the ``content``
column; each batch is bounded in rows so that large images do not build huge Arrow
buffers.  Nothing here reads a whole class or the whole store into one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import images as IMG
from ..session import bound_arrow_batches, ship_package

STORE_PATH_RE = r"^(.*)[/\\]([^/\\]+)[/\\]([^/\\]+)[/\\]([^/\\]+)$"
IMAGE_NAME_RE = r"^([0-9a-f]{16})\.jpg$"
#: rows per Arrow batch for jobs that carry image bytes
IMAGE_BATCH_ROWS = 256


def limit_arrow_batches(spark: SparkSession, rows: int = IMAGE_BATCH_ROWS) -> None:
    """Bound Arrow batches (bytes and rows) so batches of image bytes stay small."""
    ship_package(spark)
    bound_arrow_batches(spark, max_rows=rows)


def parse_store(files: DataFrame) -> DataFrame:
    """Add root, landmark_id, name, id (16 lower-case hex digits, else null) and is_image."""
    p = F.col("path")
    lid = F.regexp_extract(p, STORE_PATH_RE, 3)
    name = F.regexp_extract(p, STORE_PATH_RE, 4)
    img_id = F.regexp_extract(name, IMAGE_NAME_RE, 1)
    return (files
            .withColumn("root", F.regexp_extract(p, STORE_PATH_RE, 2))
            .withColumn("landmark_id", F.when(lid.rlike(r"^[0-9]+$"), lid.cast("bigint")))
            .withColumn("name", name)
            .withColumn("id", F.when(img_id != "", img_id))
            .withColumn("is_image", F.col("id").isNotNull()))


def store_inventory(files: DataFrame) -> DataFrame:
    """One row per file: path, root, landmark_id, id, is_image, length (content is not read)."""
    return parse_store(files.select("path", "length")).select(
        "path", "root", "landmark_id", "id", "is_image", "length")


def stored_images(files: DataFrame, root: str) -> DataFrame:
    """Files named <16 hex>.jpg under ``root``: landmark_id, id, path (content untouched)."""
    inv = parse_store(files.select("path"))
    return inv.filter((F.col("root") == root) & F.col("is_image")).select("landmark_id", "id", "path")


def root_classes(files: DataFrame, root: str, images_only: bool = False) -> DataFrame:
    """Classes with a folder under ``root`` (any file, or image files only)."""
    inv = parse_store(files.select("path")).filter(F.col("root") == root)
    if images_only:
        inv = inv.filter(F.col("is_image"))
    return inv.filter(F.col("landmark_id").isNotNull()).select("landmark_id").distinct()


VALIDATION_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])


@F.pandas_udf(VALIDATION_TYPE)
def inspect_content(content: pd.Series) -> pd.DataFrame:
    """Whether each file's bytes decode completely as PNG or JPEG; size and channels if so."""
    out = {"ok": [], "height": [], "width": [], "channels": [], "reason": []}
    for c in content:
        d = IMG.inspect_image(c, want_pixels=False)
        out["ok"].append(d.ok)
        out["height"].append(d.height if d.ok else None)
        out["width"].append(d.width if d.ok else None)
        out["channels"].append(d.channels if d.ok else None)
        out["reason"].append(None if d.ok else (d.reason or "not decodable"))
    return pd.DataFrame(out).astype({"height": "Int32", "width": "Int32", "channels": "Int32"})


def validate_images(files: DataFrame) -> DataFrame:
    """Every file: ok, height, width, channels (null unless ok), reason (null when ok)."""
    ship_package(files.sparkSession)
    v = inspect_content(F.col("content"))
    return files.select("path", v.alias("__v")).select("path", "__v.*")


RESIZED_TYPE = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])


def _resize_udf(height: int, width: int, as_png: bool = False, as_floats: bool = False,
                method: str = "nearest"):
    ship_package()
    resized = IMG.RESIZE_METHODS[method]
    if as_floats:
        rtype = T.StructType([T.StructField("features", T.ArrayType(T.FloatType())),
                              T.StructField("reason", T.StringType())])
    else:
        rtype = RESIZED_TYPE

    @F.pandas_udf(rtype)
    def resize(content: pd.Series) -> pd.DataFrame:
        rows = []
        for c in content:
            d = IMG.inspect_image(c, want_pixels=True)
            if not d.ok or d.pixels is None:
                reason = d.reason if not d.ok else f"{d.kind} pixels are not decoded"
                rows.append((None, None, None, reason) if not as_floats else (None, reason))
                continue
            rgb = resized(IMG.to_rgb(d.pixels), height, width)
            if as_floats:
                rows.append((rgb.reshape(-1).astype("float32").tolist(), None))
            else:
                data = IMG.encode_png(rgb) if as_png else rgb.tobytes()
                rows.append((height, width, data, None))
        cols = ["features", "reason"] if as_floats else ["height", "width", "data", "reason"]
        df = pd.DataFrame(rows, columns=cols)
        if not as_floats:
            df = df.astype({"height": "Int32", "width": "Int32"})
        return df

    # a filter on the result would otherwise be moved before it, and every image resized twice
    return resize.asNondeterministic()


def resized_pixels(content: Column, height: int = 224, width: int = 224, method: str = "nearest") -> Column:
    """struct(height, width, data: RGB bytes row by row, reason: why not, when not decodable)."""
    return _resize_udf(height, width, method=method)(content)


def resized_png(content: Column, height: int = 224, width: int = 224, method: str = "nearest") -> Column:
    """struct(height, width, data: a PNG file of the resized RGB image, reason)."""
    return _resize_udf(height, width, as_png=True, method=method)(content)


def resized_features(content: Column, height: int = 4, width: int = 4) -> Column:
    """struct(features: height*width*3 floats 0..255 in row, column, channel order, reason)."""
    return _resize_udf(height, width, as_floats=True)(content)
