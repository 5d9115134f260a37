"""File utilities built on the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

import json
import logging
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

# Everything Spark and its committers can leave in an output directory, whether or not the write completed.
_OUTPUT_PATTERNS = (
    SUCCESS_MARKER,
    "part-*",
    "*=*",
    ".*.crc",
    "_temporary",
    ".spark-staging-*",
    "__magic*",
)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the success marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, directory: str) -> None:
    """Write a success marker so the directory is treated as a completed write with no rows."""
    write_text(spark, f"{directory}/{SUCCESS_MARKER}", "")


def _glob_statuses(spark: SparkSession, pattern: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    return len(_glob_statuses(spark, pattern)) > 0


def has_data_files(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains Spark part files or partition directories."""
    return has_glob_match(spark, f"{directory}/{{part-*,*=*}}")


def is_output_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory that contains only Spark write artifacts."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.getFileStatus(hadoop_path).isDirectory():
        return False
    output_statuses = _glob_statuses(spark, f"{path}/{{{','.join(_OUTPUT_PATTERNS)}}}")
    return len(output_statuses) == len(_glob_statuses(spark, f"{path}/*"))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest of the paths, sizes and modification times of the files Spark would read at `path`."""
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(20, 0)")
    return "{}-{}".format(
        *spark.read.format("binaryFile")
        .load(path)
        .agg(F.count("*"), F.sum(file_hash))
        .first()
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_metrics(spark: SparkSession, path: str, **metrics: float | None) -> None:
    """Log a job's final metrics and write them to a JSON file."""
    log.info("%s: %s", path, metrics)
    write_text(spark, path, json.dumps(metrics))


class NewFolder:
    """A directory newly created by this process. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} exists already")
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
