"""Downloading images inside tasks, with timeouts and bounded concurrency.

A failed download is a row with ``ok = false`` and an ``error`` text, never a task
failure.  The URLs of a host are dealt into a fixed number of lanes.  A lane lies in one
task and is fetched one URL after the other, so a host never serves more downloads at
once than it has lanes, whatever the cluster; a task fetches several lanes at a time.
Downloads are side-effect free (content is returned, not written), so a retried
task simply fetches again.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import clean_url, url_host
from ..session import ship_package

#: downloads that a task holds before it hands them on
HELD_DOWNLOADS = 32

FETCH_FIELDS = [
    T.StructField("ok", T.BooleanType()),
    T.StructField("http_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("content", T.BinaryType()),
]


def fetch_one(url: str | None, timeout: float) -> tuple:
    """Download one URL: (ok, http_code, content_type, n_bytes, error, content); never raises."""
    if url is None or not url.strip():
        return (False, None, None, None, "no url", None)
    try:
        req = urllib.request.Request(url.strip(), headers={"User-Agent": "tessella-fetch/0.1"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            body = resp.read()
            code = getattr(resp, "status", None) or 200
            ctype = resp.headers.get("Content-Type") if resp.headers else None
        return (True, code, ctype, len(body), None, body)
    except urllib.error.HTTPError as exc:
        return (False, exc.code, None, None, f"http {exc.code}", None)
    except Exception as exc:  # any network or URL failure is recorded on the row
        return (False, None, None, None, f"{type(exc).__name__}: {exc}", None)


def fetch_urls(df: DataFrame, url_col: str = "url", timeout: float = 30.0, threads: int = 8, lanes_per_host: int = 16,
               fetch: Callable[[str | None, float], tuple] = fetch_one) -> DataFrame:
    """Add ok, http_code, content_type, n_bytes, error and content by downloading ``url_col`` with ``fetch``.

    A task holds the contents of ``HELD_DOWNLOADS`` URLs at a time.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(list(df.schema.fields) + FETCH_FIELDS)
    cols = df.columns
    lane = F.concat_ws(" ", url_host(url_col), F.pmod(F.xxhash64(url_col), F.lit(lanes_per_host)))
    # URLs are few bytes, so without a number of tasks Spark would put them all into one
    src = df.withColumn(url_col, clean_url(url_col)).withColumn("__lane", lane).repartition(
        df.sparkSession.sparkContext.defaultParallelism, "__lane")

    def fetch_batches(batches):
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in (b.iloc[k:k + HELD_DOWNLOADS] for b in batches for k in range(0, len(b), HELD_DOWNLOADS)):
                lanes = [rows for _, rows in pdf[url_col].groupby(pdf["__lane"])]
                results = pool.map(lambda rows: [fetch(u, timeout) for u in rows], lanes)
                out = pdf[cols].loc[[k for rows in lanes for k in rows.index]]
                res = pd.DataFrame([r for found in results for r in found], columns=[f.name for f in FETCH_FIELDS])
                for c in res.columns:
                    out[c] = res[c].values
                out["http_code"] = out["http_code"].astype("Int32")
                out["n_bytes"] = out["n_bytes"].astype("Int64")
                yield out

    return src.mapInPandas(fetch_batches, schema)


def fetched_usable(fetched: DataFrame) -> DataFrame:
    """A fetch is usable when it returned content with an image media type."""
    return fetched.withColumn("usable", F.col("ok") & F.coalesce(
        F.lower("content_type").startswith("image/"), F.lit(False)))
