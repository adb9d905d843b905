"""Helpers for directories and small metadata files on any Spark-supported file system."""

from __future__ import annotations

import json
import re
import uuid
from urllib.parse import unquote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._root = self._fs.makeQualified(self._hadoop_path(self.path))

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._root.toUri().toASCIIString()

    def own_name(self) -> str:
        """Return the final component of the directory's path."""
        return self._root.getName()

    def path_of(self, name: str) -> str:
        """Resolve a relative path, which may start with ``..``, to a full path."""
        return self._child(name).toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether a file or directory exists at the relative path."""
        return self._fs.exists(self._child(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        statuses = (
            self._fs.listStatus(self._child(subdir)) if self.exists(subdir) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the destination exists."""
        dst_path = self._child(dst)
        self._fs.mkdirs(dst_path.getParent())
        if self._fs.exists(dst_path) or not self._fs.rename(self._child(src), dst_path):
            raise FileExistsError(f"another writer has created {dst_path.toString()}")

    def read_json(self, name: str):
        """Read and parse a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content) -> None:
        """Write a JSON file, creating parent directories. Raise if the file already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class CommitLog:
    """Versioned JSON commit records under ``<path>/_commits``. The latest is the current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, f"{path}/_commits")

    def records(self) -> list[dict]:
        """Return all commit records, oldest first."""
        return [self._folder.read_json(name) for name in self._names()]

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version and its record, or ``(0, None)`` if the log is empty."""
        names = self._names()
        return len(names), self._folder.read_json(names[-1]) if names else None

    def add(self, base_version: int, record: dict) -> None:
        """Commit ``record`` as ``base_version + 1``. Raise if another writer committed it first."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._folder.write_json(temp_name, record)
        self._folder.move(temp_name, f"{base_version + 1:010d}.json")

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def path_from_uri(uri: str) -> str:
    """Convert a file URI listed by Spark to a decoded, glob-escaped path for reading."""
    return escape_glob_path(unquote(uri))


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
