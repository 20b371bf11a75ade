"""File operations on the landing store through Hadoop's ``FileSystem``.

Publishing a run is a rename of a complete staged folder, which is atomic on
HDFS and local disks.  Works for any URI scheme the cluster has a Hadoop
connector for.  Nothing here deletes data written by an earlier run: a
replaced snapshot or an uncommitted folder is moved to a hidden folder
(its name starts with ``_``, which Spark's readers skip) instead.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; the parent of ``dst`` is created first."""
    fs, s = _fs(spark, src)
    d = _path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def rename_many(spark: SparkSession, moves: list[tuple[str, str]], threads: int = 16) -> None:
    """Several independent moves at once (each is one metadata call on the store)."""
    if len(moves) <= 1:
        for src, dst in moves:
            rename(spark, src, dst)
        return
    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(lambda m: rename(spark, *m), moves))


def swap_many(spark: SparkSession, swaps: list[tuple[str, str, str]], threads: int = 16) -> None:
    """For each (current, aside, new): move current to aside, then new to current.

    Swaps run in parallel; within one swap a reader can miss that folder for a
    moment but never sees both versions.
    """

    def one(s):
        rename(spark, s[0], s[1])
        rename(spark, s[2], s[0])

    with ThreadPoolExecutor(max_workers=threads) as pool:
        list(pool.map(one, swaps))


def create_marker(spark: SparkSession, path: str, stale_after_s: int = 6 * 3600) -> bool:
    """Create an empty file only if it is absent; False if another holder has it.

    A marker older than ``stale_after_s`` is taken to be left by a crashed
    holder and is moved aside (under ``_stale``) before trying again.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        age = time.time() - fs.getFileStatus(p).getModificationTime() / 1000
        if age < stale_after_s:
            return False
        rename(spark, path, f"{path.rsplit('/', 1)[0]}/_stale/{name_of(path)}-{uuid.uuid4().hex[:8]}")
    try:
        fs.create(p, False).close()
    except Exception:
        return False
    return True


def content_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging folder)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Child folders of ``path`` (full paths), none if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Files directly in ``path`` (full paths, sorted), none if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile())


def data_folders(spark: SparkSession, path: str) -> list[str]:
    """Every folder at or below ``path`` that holds Parquet files, hidden folders included."""
    fs, p = _fs(spark, path)
    found = set()
    files = fs.listFiles(p, True) if fs.exists(p) else None
    while files is not None and files.hasNext():
        file = files.next().getPath().toString()
        if file.endswith(".parquet"):
            found.add(file.rsplit("/", 1)[0])
    return sorted(found)


def glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a Hadoop glob pattern (one listing call per pattern level)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return [str(s.getPath().toString()) for s in (found or []) if s.isDirectory()]


def name_of(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file: to a hidden name beside it, then renamed into place.

    A reader never sees a partly written file.
    """
    fs, p = _fs(spark, path)
    tmp = _path(spark, f"{path.rsplit('/', 1)[0]}/_tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    fs.mkdirs(p.getParent())
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of one small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = _jvm(spark)
        out = jvm.java.io.ByteArrayOutputStream()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 65536, False)
        return bytes(out.toByteArray()).decode("utf-8")
    finally:
        stream.close()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session; only in local mode, when none is set, a temporary
    folder is taken and set.  On a cluster an unset folder is an error.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
            base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        os.makedirs(base[len("file:"):], exist_ok=True)
    return f"{base}/landfall/{label}-{uuid.uuid4().hex[:12]}"
