"""Path utilities built on the Hadoop FileSystem API, so they work with any storage Spark can read."""

import re
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

_FORMATS = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "ndjson": "json",
    "parquet": "parquet",
}


class MissingInputError(FileNotFoundError):
    """Raised when an input path matches no files or directories."""


class MalformedFileError(ValueError):
    """Raised when a file cannot be parsed into records unambiguously."""


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([str(directory).rstrip("/"), *parts])


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a path or glob."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a path or glob."""
    return len(_glob_statuses(spark, pattern))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob has any matches."""
    return count_matches(spark, pattern) > 0


def require_paths_exist(spark: SparkSession, *patterns: str) -> None:
    """Raise ``MissingInputError`` if any path or glob has no matches."""
    for pattern in patterns:
        if not exists(spark, pattern):
            raise MissingInputError(f"Input not found: {pattern}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, without expanding globs."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def detect_format(spark: SparkSession, pattern: str) -> str:
    """Infer ``csv``, ``json`` or ``parquet`` from the extension of the first data file at or under ``pattern``."""
    require_paths_exist(spark, pattern)
    fs, _ = _locate(spark, pattern)
    file_names = (
        name
        for status in _glob_statuses(spark, pattern)
        for name in _iter_data_file_names(fs, status.getPath())
    )
    return _infer_format_from_name(next(file_names, "")) or "parquet"


def detect_stream_format(spark: SparkSession, pattern: str) -> str:
    """Infer the format like ``detect_format``, but a glob such as ``landing/*.csv`` needs no existing files."""
    basename = pattern.rsplit("/", 1)[-1]
    return ("*" in basename and _infer_format_from_name(basename)) or detect_format(
        spark, pattern
    )


def reads_from(df: DataFrame, directory: str) -> bool:
    """Return whether any input file of ``df`` is under ``directory``."""
    fs, hadoop_path = _locate(df.sparkSession, directory)
    dir_uri = urlsplit(fs.makeQualified(hadoop_path).toUri().toString() + "/")
    input_uris = map(urlsplit, df.inputFiles())
    return any(
        uri.netloc == dir_uri.netloc and uri.path.startswith(dir_uri.path)
        for uri in input_uris
    )


def _infer_format_from_name(name: str) -> str | None:
    suffixes = reversed(name.lower().split(".")[1:])
    return next((_FORMATS[suffix] for suffix in suffixes if suffix in _FORMATS), None)


def _iter_data_file_names(fs, hadoop_path) -> Iterator[str]:
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if not name.startswith(("_", ".")):
            yield from (
                _iter_data_file_names(fs, entry.getPath())
                if entry.isDirectory()
                else [name]
            )


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, hadoop_path = _locate(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
