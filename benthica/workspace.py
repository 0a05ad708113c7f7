"""Where jobs keep their intermediate and output tables.

Jobs write to a shared folder so that lineage is cut by a real table on
durable storage, never by executor-local state. The folder is the cluster's
``spark.checkpoint.dir``; only when it is unset and Spark runs in local mode
does the library pick a private temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PACKAGE_FOLDER = "benthica"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up in local mode if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="benthica-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, its lineage cut."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession, tables_dir: str) -> str:
    """The folder holding everything derived from the tables in ``tables_dir``."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/{_PACKAGE_FOLDER}/{key}"


def fresh_folder(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{workspace(spark, tables_dir)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file under ``paths`` is added, removed, replaced or rewritten.

    Spark lists the files as rows (name, size, time) without reading them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    seen = files.agg(F.count("*").alias("n"),
                     F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return hashlib.sha1(f"{seen['n']} {seen['h']}".encode()).hexdigest()[:16]


_PUBLISHED_SCHEMA = "run string, finished timestamp"


def new_run(root: str) -> str:
    """An unused folder for the next run of a job that publishes its outputs under ``root``."""
    return f"{root}/runs/{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, root: str, run: str) -> None:
    """Makes ``run`` the current run of ``root``, by one appended record.

    Earlier runs stay as they are, so whoever still reads one is not disturbed.
    """
    spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("finished")) \
        .coalesce(1).write.mode("append").json(f"{root}/published")


def current_run(spark: SparkSession, root: str) -> str | None:
    """The folder of the last run published under ``root``, or None before the first."""
    try:
        runs = spark.read.schema(_PUBLISHED_SCHEMA).json(f"{root}/published")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return runs.agg(F.max_by("run", "finished")).first()[0]


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
