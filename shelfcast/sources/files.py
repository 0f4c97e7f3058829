"""Helpers built on the Hadoop FileSystem API, so they work with any storage the session can access."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified form of ``path``, including scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching their names, which would cost two JVM calls per file."""
    return len(df._jdf.inputFiles())


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file found at or under ``path``, avoiding a full listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        file_name = (
            name
            if entry.isFile()
            else find_first_data_file(spark, entry.getPath().toString())
        )
        if file_name:
            return file_name
    return None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was created by another job")


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by :meth:`discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir.rstrip('/')}/shelfcast-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
