"""Helpers for small metadata files, folder listings and renames on any file system configured for Spark."""

import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_HIDDEN_PREFIXES = ("_", ".")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file metadata under a path or glob to detect added, removed or rewritten files without opening them."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


class Folder:
    """A folder on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(path)
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(jvm_path).toString()

    def _resolve(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")

    @property
    def exists(self) -> bool:
        """Whether the path is an existing folder. False for files and glob patterns."""
        return self._fs.isDirectory(self._resolve(""))

    def has(self, relative_path: str) -> bool:
        """Return whether a file or subfolder exists at the relative path."""
        return self._fs.exists(self._resolve(relative_path))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of the folder or a subfolder, excluding those Spark treats as hidden."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(subfolder))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each non-hidden file at or below the path, which may be a glob pattern."""
        sizes, entries = [], []
        for match in self._fs.globStatus(self._resolve("")) or []:
            entries.extend(
                self._fs.listStatus(match.getPath()) if match.isDirectory() else [match]
            )
        while entries:
            entry = entries.pop()
            if entry.getPath().getName().startswith(_HIDDEN_PREFIXES):
                continue
            if entry.isDirectory():
                entries.extend(self._fs.listStatus(entry.getPath()))
            else:
                sizes.append(entry.getLen())
        return sizes

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a small text file atomically. Raise `FileExistsError` if it already exists."""
        target = self._resolve(relative_path)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(relative_path) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{relative_path}")

    def move_once(self, source: str, destination: str) -> None:
        """Move a file or subfolder idempotently. Do nothing if the destination already exists."""
        target = self._resolve(destination)
        if not self._fs.exists(target):
            self._fs.mkdirs(target.getParent())
            if not self._fs.rename(self._resolve(source), target):
                raise OSError(
                    f"Could not move {source} to {destination} in {self.path}."
                )
