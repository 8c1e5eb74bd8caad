"""Where jobs keep the tables they maintain between runs.

Stored tables live in the shared folder the cluster names in
``spark.checkpoint.dir``, under ``trialscope/<digest of the input folder>``, so
runs over different inputs never mix their state. Only a local session with no
checkpoint folder gets a private temporary one; a cluster without a shared
folder is an error, because a machine-local folder would not survive the loss
of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a temporary one only for local sessions."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trialscope-"))
    return sc.getCheckpointDir().rstrip("/")


def store_root(spark: SparkSession, data_root: str) -> str:
    """Folder of the tables kept for one input data folder."""
    digest = hashlib.sha1(data_root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/trialscope/{digest}"


def scratch_dir(spark: SparkSession, data_root: str, name: str) -> str:
    """A fresh, never reused folder for one run's intermediate output."""
    return f"{store_root(spark, data_root)}/runs/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system so any shared store works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and authority that Spark's file system configuration gives it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def worker_file_system(spark: SparkSession, path: str) -> tuple[pafs.FileSystem, str]:
    """A shared folder as Python workers can write to it: its file system and the folder's place there."""
    uri = qualified_path(spark, path)
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    try:
        return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    except ValueError as err:
        raise ValueError(f"Python workers cannot write to {uri}") from err


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on any store Spark can read."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def has_success(spark: SparkSession, path: str) -> bool:
    """Whether a completed Spark write is at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_stored(spark: SparkSession, path: str, schema=None, partitioned: bool = False) -> DataFrame | None:
    """A stored Parquet table, or None when it was never written.

    Whole-table writes leave a ``_SUCCESS`` marker, which must be present.
    Tables written one partition at a time (dynamic partition overwrite) have
    no marker at their root; ``partitioned`` accepts them once the folder exists.
    """
    if not (path_exists(spark, path) if partitioned else has_success(spark, path)):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    Used after side-effecting steps (model calls), so that later branches
    re-read the stored rows instead of recomputing them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )


# Tables in versions: the folders ``<table>/_data/*`` hold whole versions, and the highest number in
# ``<table>/_versions`` names the current one.


def _current_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and data folder of a table's current version; (0, None) if it has none."""
    jvm = spark.sparkContext._jvm
    versions = jvm.org.apache.hadoop.fs.Path(f"{path}/_versions")
    fs = versions.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(versions):
        return 0, None
    names = [f.getPath().getName() for f in fs.listStatus(versions)]
    number = max((int(n) for n in names if n.isdigit()), default=0)
    if not number:
        return 0, None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(versions, f"{number:012d}"))
    try:
        return number, f"{path}/_data/{stream.readUTF()}"
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, number: int, folder: str) -> bool:
    """Makes ``folder`` version ``number``, unless another writer has published that number first."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    versions = jvm.org.apache.hadoop.fs.Path(qualified_path(spark, f"{path}/_versions"))
    written = jvm.org.apache.hadoop.fs.Path(versions, f".{uuid.uuid4().hex}")
    stream = versions.getFileSystem(conf).create(written)
    stream.writeUTF(folder)
    stream.close()
    keep_existing = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(versions.toUri(), conf).rename(
            written, jvm.org.apache.hadoop.fs.Path(versions, f"{number:012d}"), keep_existing)
    except Py4JJavaError as err:
        if err.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        versions.getFileSystem(conf).delete(written, False)
        return False
    return True


def read_table(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The current version of a table kept by :func:`update_table`, or None when it has none."""
    folder = _current_version(spark, path)[1]
    if folder is None:
        return None
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(folder)


def update_table(spark: SparkSession, path: str, change: Callable[[DataFrame | None], DataFrame],
                 partition_by: list[str] | None = None, schema: str | StructType | None = None,
                 superseded: list[str] | None = None) -> DataFrame:
    """Replaces a table by ``change(its current rows, or None)`` and returns it as stored.

    The new version is written beside the old one and takes its place in one
    step, so a stop at any point leaves either of them whole. If another writer
    was faster, ``change`` is applied again to that writer's version, so no update
    is lost. ``schema`` declares the stored columns, which matters for partition
    columns that look like numbers. Old versions stay, because others may be reading them. A caller that
    updates a table many times in a run passes the same ``superseded`` list each
    time: the versions that this run wrote and replaced are then removed.
    """
    while True:
        number, folder = _current_version(spark, path)
        reader = spark.read if schema is None else spark.read.schema(schema)
        df = change(None if folder is None else reader.parquet(folder))
        name = f"{number + 1:012d}-{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{path}/_data/{name}")
        if _publish(spark, path, number + 1, name):
            break
    if superseded is not None:
        for old in superseded:
            remove_own(spark, old)
        superseded[:] = [f"{path}/_data/{name}"]
    return spark.read.schema(df.schema).parquet(f"{path}/_data/{name}").select(df.columns)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replaces a table by ``df``, which may read it, and returns it as stored (see :func:`update_table`)."""
    return update_table(df.sparkSession, path, lambda _: df, partition_by)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Removes a folder that the running job made itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def pin(df: DataFrame) -> DataFrame:
    """Materialises a small intermediate result that several branches of a job read.

    Spark cannot always reuse a shared subplan (branches prune columns and
    infer filters differently), so each branch would rescan the inputs. A
    reliable checkpoint in the shared folder computes it once, survives the
    loss of an executor and cuts the lineage.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
