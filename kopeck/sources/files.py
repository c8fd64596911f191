"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append ``names`` to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match the glob ``pattern``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside ``folder``, or return an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
