"""File operations missing from the DataFrame API, for any Hadoop-compatible file system the cluster can access."""

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def has_unique_name(path: str) -> bool:
    return re.search(r"_[0-9a-f]{16}$", path) is not None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def uri_to_escaped_glob(uri: str) -> str:
    """Convert a percent-encoded URI to an escaped glob pattern that matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def make_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the base name of the last glob match in sorted order, or None if nothing matches."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def exists(spark: SparkSession, pattern: str) -> bool:
    return last_match(spark, pattern) is not None


def list_folder(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return sorted(entry.getPath().toString() for entry in fs.listStatus(hadoop_path))


def contains_any_path(folder: str, paths: Iterable[str]) -> bool:
    return any(f"{path}/".startswith(f"{folder}/") for path in paths)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file that appears whole or not at all; an existing file is never replaced."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(unique_name(".draft"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class OwnedFolder:
    """A uniquely named directory owned by the current run. A run may delete only the directories it owns."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{unique_name(prefix)}"

    def remove(self, child: str = "") -> None:
        """Recursively delete the directory, or only `child` if given."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, f"{self.path}/{child}")
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
