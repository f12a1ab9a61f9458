"""Small file-system helpers over the Hadoop FileSystem of the session.

Spark's own writers do the data movement; these helpers only check whether
a folder exists or is empty, and rename a finished folder into place, which
is atomic on HDFS and on local and POSIX shared file systems.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tonnage.session import ensure_checkpoint_dir
from tonnage.sinks.folders import folder_writer

log = logging.getLogger(__name__)
T = TypeVar("T")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_empty_or_missing(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return True
    return fs.getFileStatus(p).isDirectory() and len(fs.listStatus(p)) == 0


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder into place; raises if the file system refuses."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the file system that Spark resolves it on."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def write_findings(df: DataFrame, folder: str, what: str) -> None:
    """Write all findings of a job as a table and log where they are and how many, if there are any."""
    found = Observation()
    df.observe(found, F.count(F.lit(1)).alias("count")).write.mode("errorifexists").parquet(folder)
    if found.get["count"]:
        log.warning("%d %s: see %s", found.get["count"], what, folder)


def write_once(df: DataFrame, folder: str, *partitions: str) -> DataFrame:
    """Write a table to a new folder and return it read back, so that whatever uses it doesn't compute it again."""
    df.write.mode("errorifexists").partitionBy(*partitions).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_folders(df: DataFrame, folder: str, *partitions: str, by: Sequence[str] = ()) -> None:
    """Write a table with one folder per value of ``partitions``, each from one task; ``by`` may name fewer columns to deal rows by.

    There may be very many folders, so each task moves its own files into
    place instead of leaving them all to the end of the job.
    """
    dealt, place = df.repartition(*(by or partitions)), qualified(df.sparkSession, folder)
    if not place.startswith("file:"):
        dealt.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy(*partitions).parquet(folder)
        return
    if exists(df.sparkSession, folder):
        raise FileExistsError(f"{folder} exists already")
    write = folder_writer(re.sub("^file:/*", "/", place), partitions)
    dealt.sortWithinPartitions(*partitions).mapInArrow(write, "n_rows long").agg(F.sum("n_rows")).collect()
    touch(df.sparkSession, f"{folder.rstrip('/')}/_SUCCESS")


def at_once(*jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs at the same time, so that small stages of one fill cores that another leaves idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(job) for job in jobs]]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the session's shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/tonnage/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, computes ``df`` only once, and
    gives later plans the table's real size for their join choices.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, f"tables/{purpose}")
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """(name, length, modification time) of every entry directly under ``path``, sorted.

    Cheap to take (one listing) and changes whenever a table file or folder
    is added, replaced or removed.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return ()
    return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)))
