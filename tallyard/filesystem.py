"""Control file I/O and directory listings on any file system that Spark is configured for."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file operations that DataFrame readers and writers don't expose."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._path = getattr(self._context._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def paths(self, pattern: str) -> list[str]:
        """List the files and directories that match a glob pattern."""
        return [match.getPath().toString() for match in self._matches(pattern)]

    def last_path(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, *, overwrite: bool = True) -> None:
        self.write_bytes(path, text.encode(), overwrite=overwrite)

    def write_bytes(self, path: str, content: bytes, *, overwrite: bool = True) -> None:
        """Write a temporary file and rename it, so readers never see a partial write."""
        temp_path = self._path(f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.exists(path) and self._fs.rename(temp_path, self._path(path)):
            return
        if not overwrite:
            raise FileExistsError(path)
        self._rename_over(temp_path, self._path(path))

    def remove_on_exit(self, directory: str) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path(directory))

    def _rename_over(self, source, target) -> None:
        hadoop = self._context._jvm.org.apache.hadoop.fs
        options = self._context._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(source, target, options)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
