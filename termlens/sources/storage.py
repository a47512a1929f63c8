"""Hadoop FileSystem helpers, and checkpoint and scratch directories shared with executors."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way everywhere."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` exists, so a job never overwrites data it did not write."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to `target`, which must not exist."""
    require_absent(spark, target)
    fs, hadoop_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path to write to, and move it to `target` on success.

    The path is inside a new hidden directory next to `target`, which is always deleted on exit.
    """
    require_absent(spark, target)
    staging_dir = posixpath.join(
        posixpath.dirname(target.rstrip("/")), f"_staging-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield f"{staging_dir}/draft"
        move(spark, f"{staging_dir}/draft", target)
    finally:
        fs.delete(hadoop_path, True)


def _create_temp_dir(spark: SparkSession, parent_dir: str, purpose: str) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    temp_dir = f"{parent_dir}/termlens-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, or else a new one in the SQL warehouse.

    The warehouse is where executors write tables, so it is shared under every master.
    """
    return spark.conf.get(CHECKPOINT_SETTING, None) or _create_temp_dir(
        spark, spark.conf.get("spark.sql.warehouse.dir"), "checkpoints"
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory on shared storage, setting it if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_root(spark))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return _create_temp_dir(spark, get_checkpoint_dir(spark), purpose)


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch directory on shared storage, and delete it when the block exits."""
    scratch_dir = create_scratch_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def resolve_store_dir(spark: SparkSession, store_dir: str | None) -> str:
    """Return `store_dir` if given, or a new scratch directory for stored results."""
    return store_dir or create_scratch_dir(spark, "results")
