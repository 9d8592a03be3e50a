"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Do nothing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        fs.deleteOnExit(hadoop_path)


def delete_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in the same run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
