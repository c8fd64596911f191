"""Scratch storage for intermediate results that must survive executor loss.

Results are staged as Parquet tables in the shared folder set by ``spark.checkpoint.dir``. Staging truncates the
lineage like ``DataFrame.checkpoint``, but adds compression, column pruning and accurate size statistics. A checkpoint
keeps the planner's size estimate instead, which every join in a loop multiplies until planning stalls.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from kopeck.session import overridden
from kopeck.sources import files
from kopeck.sources.tables import overwrite_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.kopeck.runFolder"

Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, under the active :func:`scratch_run` folder if there is one."""
    parent = spark.conf.get(_RUN_FOLDER_SETTING, None) or get_shared_folder(spark)
    return files.join(parent, f"kopeck-{label}-{uuid.uuid4().hex}")


def stage(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back. The files are kept until a :func:`scratch_run` ends."""
    return _materialize(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a folder at a :func:`new_scratch_path` and delete it when the ``with`` block exits."""
    folder = new_scratch_path(spark, label)
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like :func:`stage` whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark, label) as folder:
        yield make_staging_store(folder)


@contextmanager
def scratch_run(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's scratch data to a new folder that is deleted when the ``with`` block exits.

    Results that depend on staged tables must be collected or written before the block exits.
    """
    with temporary_folder(spark, "run") as folder, overridden(
        spark, {_RUN_FOLDER_SETTING: folder}
    ):
        yield


def make_staging_store(folder: str) -> Store:
    """Return a function like :func:`stage` that writes sequentially numbered tables under ``folder``."""
    table_ids = count()
    return lambda rows: _materialize(rows, files.join(folder, str(next(table_ids))))


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    return overwrite_table(rows, path, compression="zstd")


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is created once per process and deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="kopeck-", ignore_cleanup_errors=True)
