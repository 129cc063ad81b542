"""File operations used by the jobs, for any file system that Spark can write to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


class Folder:
    """A path together with its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        root = self._path_type(path)
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._system.makeQualified(root).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path_type(self.path))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._system.isFile(self._path_type(self.path))

    def make(self, relative_path: str = "") -> None:
        """Create this directory, or a subdirectory, if it does not exist."""
        self._system.mkdirs(self._path_type(f"{self.path}/{relative_path}"))

    def find(self, pattern: str) -> list[str]:
        """List the paths matching a glob. Pattern and results are relative to this directory."""
        matches = self._system.globStatus(
            self._path_type(f"{escape_glob(self.path)}/{pattern}")
        )
        if not matches:
            return []
        # Join the paths in the JVM so that a long listing transfers in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in listing.split("\0")]

    def write_text(self, relative_path: str, text: str) -> None:
        """Create a small text file in this directory."""
        stream = self._system.create(
            self._path_type(f"{self.path}/{relative_path}"), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, relative_path: str) -> str:
        """Read a small text file from this directory."""
        stream = self._system.open(self._path_type(f"{self.path}/{relative_path}"))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield the relative path of a new hidden staging directory, and delete it on exit.

        Each append uses its own staging directory. Spark shares one `_temporary` directory among
        all jobs writing to a path and clears it when any of them finishes, so concurrent direct
        appends can silently lose rows.
        """
        staging_dir = f"_incoming/{uuid.uuid4().hex}/"
        self.make(staging_dir)
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path_type(f"{self.path}/{staging_dir}"), True)

    def move_files(self, source_dir: str, target_dir: str) -> None:
        """Move the Parquet files in the subdirectory `source_dir` to `target_dir`."""
        self._system.mkdirs(self._path_type(target_dir))
        files = self.find(f"{source_dir.rstrip('/')}/*.parquet")
        destinations = (f"{target_dir}/{file.rsplit('/', 1)[-1]}" for file in files)
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self.move, files, destinations))

    def move(self, relative_path: str, destination: str) -> None:
        """Move the file or directory at `relative_path` to `destination`."""
        source = f"{self.path}/{relative_path}"
        if not self._system.rename(
            self._path_type(source), self._path_type(destination)
        ):
            raise OSError(f"could not move {source} to {destination}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
