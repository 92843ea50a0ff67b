"""Column expressions shared by the jobs.  All of them stay JVM-side (codegen).

``seeded_hash`` is the single source of randomness: every draw (classes, quotas,
row order, shuffles) orders or reduces by it, so a result depends only on the
seed and the keys, never on partitioning, cluster size or task timing.  DuckDB
computes the same value, which lets SQL restate the sampling jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1234


def seeded_digest(tag: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """md5("<seed>:<tag>:<key>") in lower-case hex."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string")))


def seeded_hash(tag: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """A uniform 60-bit integer from md5("<seed>:<tag>:<key>"), as bigint.

    ``tag`` separates independent draws (e.g. "class", "quota", "row").
    """
    return F.conv(F.substring(seeded_digest(tag, key, seed), 1, 15), 16, 10).cast("bigint")


def duck_seeded_hash(tag: str, key_sql: str, seed: int = DEFAULT_SEED) -> str:
    """The same hash as SQL text for DuckDB."""
    return (f"cast('0x' || substr(md5('{seed}:{tag}:' || cast({key_sql} as varchar)), 1, 15)"
            f" as bigint)")


def uniform_int(tag: str, key: Column | str, lo: int, hi: int, seed: int = DEFAULT_SEED) -> Column:
    """An integer drawn uniformly from lo..hi (both included), fixed by (seed, tag, key)."""
    return (F.lit(lo) + F.pmod(seeded_hash(tag, key, seed), F.lit(hi - lo + 1))).cast("int")


def duck_uniform_int(tag: str, key_sql: str, lo: int, hi: int, seed: int = DEFAULT_SEED) -> str:
    """The same uniform integer as SQL text for DuckDB."""
    return f"cast({lo} + ({duck_seeded_hash(tag, key_sql, seed)} % {hi - lo + 1}) as integer)"


def trimmed(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def clean_url(col: Column | str) -> Column:
    """URL with surrounding white space removed; empty becomes null."""
    t = trimmed(col)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def url_host(col: Column | str) -> Column:
    """Lower-cased text between '://' and the next '/', '?' or the end of the trimmed URL."""
    return F.lower(F.regexp_extract(trimmed(col), r"://([^/?]*)", 1))


def status_norm(col: Column | str = "status") -> Column:
    """Status trimmed of white space and lower-cased."""
    return F.lower(trimmed(col))


def is_ok(col: Column | str = "status") -> Column:
    """Status is 'ok' ignoring case and surrounding white space; null is not ok."""
    return F.coalesce(status_norm(col) == "ok", F.lit(False))


def is_image_type(col: Column | str = "content_type") -> Column:
    """content_type starts with 'image/', ignoring case; null is not an image."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(col).startswith("image/"), F.lit(False))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
