"""Helpers for small files and JSON records, using Spark's Hadoop FileSystem API."""

import json
import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    file_system, hadoop_path = _resolve(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    file_system, hadoop_path = _resolve(spark, path)
    entries = file_system.listStatus(hadoop_path)
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only on directories the library created in this run."""
    file_system, hadoop_path = _resolve(spark, own_folder)
    file_system.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified path, including its scheme and authority."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_json(spark: SparkSession, path: str, record) -> None:
    write_bytes(spark, path, json.dumps(record, default=str, indent=1).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically. Raise ``FileExistsError`` if the path already exists."""
    file_system, target_path = _resolve(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")


def read_json(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class RecordLog:
    """An append-only log of JSON records in a directory, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def __len__(self) -> int:
        """Count the records using exponential search, to avoid listing a large directory."""
        low, high = -1, 0
        while exists(self._spark, self._path(high)):
            low, high = high, 2 * high + 1
        while high - low > 1:
            mid = (low + high) // 2
            if exists(self._spark, self._path(mid)):
                low = mid
            else:
                high = mid
        return high

    def read(self, index: int):
        return read_json(self._spark, self._path(index))

    def write(self, index: int, record) -> None:
        write_json(self._spark, self._path(index), record)

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:08d}.json"
