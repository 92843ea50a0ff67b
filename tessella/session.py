"""Session construction and the shared work folder.

Jobs that persist intermediate tables or cut lineage write under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared storage
(HDFS, S3, ...) on a cluster; only a local-mode session may fall back to a
fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

TESSELLA_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def build_session(master: str | None = None, app: str = "tessella",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in TESSELLA_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local-mode session gets a fresh temporary folder
    (as tests do); any other session must be configured with shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    root = conf_dir or current
    if root:
        if current is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs")
    root = tempfile.mkdtemp(prefix="tessella-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.tessella.localWorkDir", root)
    return root


_CODE_FINGERPRINT: list[str] = []


def code_fingerprint() -> str:
    """A short hash of the package's source, so resumable runs never mix outputs of two versions."""
    import hashlib

    if not _CODE_FINGERPRINT:
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        digest = hashlib.sha256()
        for root, _, files in sorted(os.walk(pkg_dir)):
            for f in sorted(files):
                if f.endswith(".py"):
                    with open(os.path.join(root, f), "rb") as fh:
                        digest.update(f.encode() + fh.read())
        _CODE_FINGERPRINT.append(digest.hexdigest()[:10])
    return _CODE_FINGERPRINT[0]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. ``work_path(spark, "ingest", "index")``."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "tessella", *parts])


def dataset_key(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    import hashlib

    base = os.path.basename(data_dir.rstrip("/")) or "data"
    return f"{base}-{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:8]}"


def job_path(spark: SparkSession, data_dir: str, job: str, *parts: str) -> str:
    """The output folder of ``job`` run on ``data_dir``; a rerun on the same input replaces it."""
    return work_path(spark, job, dataset_key(data_dir), *parts)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on a local or mounted filesystem can open the path.

    Any other scheme is an error: each executor would otherwise write to a folder of its own.
    """
    if not is_local_fs(path):
        raise ValueError(f"{path} is not on a local or mounted filesystem")
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    """True for paths on a local (or mounted) filesystem."""
    return path.startswith("file:") or ":/" not in path


def ensure_dir(path: str) -> None:
    """Create a local output folder (and parents) when it does not exist yet."""
    if is_local_fs(path):
        os.makedirs(local_path(path), exist_ok=True)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold ``settings`` for the block, then put back what the session had."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


ARROW_BATCH_BYTES = 64 * 1024 * 1024


def bound_arrow_batches(spark: SparkSession, max_bytes: int = ARROW_BATCH_BYTES,
                        max_rows: int | None = None) -> None:
    """Bound the Arrow batches handed to Python tasks (bytes, and optionally rows).

    Jobs that carry file contents (images, tensor files) would otherwise build batches
    of up to 10,000 rows of arbitrary size.  Only lowers existing limits.
    """
    key_bytes = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = int(spark.conf.get(key_bytes, str(2 ** 31 - 1)))
    if current > max_bytes:
        spark.conf.set(key_bytes, str(max_bytes))
    if max_rows is not None:
        key_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
        if int(spark.conf.get(key_rows, "10000")) > max_rows:
            spark.conf.set(key_rows, str(max_rows))


_SHIPPED_FLAG = "spark.tessella.pyfilesShipped"


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``tessella`` importable in Python workers (once per session) via ``addPyFile``.

    The package is zipped on the driver and distributed by Spark with the job, so
    executors need no installation and any working directory works.
    """
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None or spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    fd, zip_path = tempfile.mkstemp(prefix="tessella-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(zip_path)
    spark.conf.set(_SHIPPED_FLAG, "true")
