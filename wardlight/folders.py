"""Folder operations for any file system Spark supports: local, HDFS or an object store."""

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create(spark: SparkSession, folder: str) -> None:
    fs, path = resolve_path(spark, folder)
    fs.mkdirs(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` has a `_SUCCESS` marker, which Spark also creates after every successful write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, marker_path = resolve_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    fs.createNewFile(marker_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, normalized form of `path`, so that equivalent paths compare equal."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def paths_overlap(spark: SparkSession, one: str, other: str) -> bool:
    """Check whether the two paths are equal or one is nested under the other."""
    one, other = (f"{qualify_path(spark, path).rstrip('/')}/" for path in (one, other))
    return one.startswith(other) or other.startswith(one)
