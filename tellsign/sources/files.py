"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_version(spark: SparkSession, path: str) -> str | None:
    """Return a version string from the file's size and modification time, or None for a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getLen()} bytes of {status.getModificationTime()}"
        if status.isFile()
        else None
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_max_file_size(spark: SparkSession, folder: str) -> int:
    """Return the size in bytes of the largest file directly in a directory, or 0 if it has none."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return max((status.getLen() for status in fs.listStatus(hadoop_path)), default=0)


def write_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Create a marker file. An empty marker is created atomically, even on object stores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(note.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Return the first ``size`` bytes of a file, without decompressing it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(size))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising an error if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target):
        raise FileExistsError(target)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


class ManagedDirectory:
    """A directory created and owned by this process, deleted on exit unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_hadoop_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
