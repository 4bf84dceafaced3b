"""Hadoop file system operations that Spark's readers and writers do not provide."""

import json
from collections.abc import Mapping
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


class Folder:
    """A directory at a Hadoop URI. Paths passed to its methods are relative to it."""

    def __init__(
        self, spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
    ):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in (options or {}).items():
            hadoop_conf.set(key, value)
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(uri)
        self._files = root.getFileSystem(hadoop_conf)
        self.uri = self._files.makeQualified(root).toString().rstrip("/")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_json(self, path: str) -> dict:
        """Read a small JSON file, returning an empty dict if it is missing or empty."""
        return json.loads(self.exists(path) and self.read_text(path) or "{}")

    def write_json(self, path: str, content: dict) -> None:
        """Create or overwrite a small JSON file."""
        self.write_text(path, json.dumps(content))

    def children(self, path: str) -> list[str]:
        """List a directory's entries, excluding the hidden ones that Spark also ignores."""
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        )
        return [child for child in names if not child.startswith(("_", "."))]

    def require_only(self, path: str, *patterns: str) -> None:
        """Raise if a visible entry matches no pattern, to avoid overwriting unrelated data."""
        for child in self.children(path) if self.exists(path) else ():
            if not any(fnmatchcase(child, pattern) for pattern in patterns):
                raise FileExistsError(
                    f"{self.uri}/{path} holds {child}, which no job wrote"
                )

    def move(self, source: str, target: str) -> None:
        """Move a file to ``target``, which must not exist, creating its parent directories."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.uri}")

    def release_at_exit(self) -> None:
        """Mark a scratch directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path_class(self.uri))

    def _path(self, path: str):
        return self._path_class(f"{self.uri}/{path}")
