"""Path and marker file operations on any Hadoop-compatible file system. File contents are never read or written here."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, starmap

from pyspark.sql import SparkSession

Move = tuple[str, str]

_HIDDEN_PREFIXES = ("_", ".")
# Object stores implement each move as a copy, which is slow enough to be worth parallelizing.
_MAX_CONCURRENT_MOVES = 16


def _run_concurrently(
    func: Callable[[str, str], object], moves: Sequence[Move]
) -> list:
    if len(moves) < _MAX_CONCURRENT_MOVES // 4:
        return list(starmap(func, moves))
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        return list(pool.map(func, *zip(*moves)))


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme and resolved against the working directory."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        return self._hadoop.getFileStatus(self._path(path)).getLen()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )

    def data_names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, excluding marker files and other hidden entries."""
        return [
            name for name in self.names(folder) if not name.startswith(_HIDDEN_PREFIXES)
        ]

    def holds_data(self, folder: str) -> bool:
        """Return whether a folder contains any non-hidden entries."""
        entries = (
            self._hadoop.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return any(
            not entry.getPath().getName().startswith(_HIDDEN_PREFIXES)
            for entry in entries
        )

    def make_folder(self, path: str) -> None:
        if not self._hadoop.mkdirs(self._path(path)):
            raise OSError(f"cannot create {path}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder under ``parent`` and return its path."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self._made.add(path)
        return path

    def mark(self, path: str) -> None:
        """Create an empty marker file at ``path`` if it does not already exist."""
        self._hadoop.createNewFile(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder. ``target`` must not exist, but its parent folder must."""
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def move_into(self, moves: Sequence[Move]) -> None:
        """Move each source folder's data files into its target, preserving relative paths and existing files."""
        for parent in {target.rpartition("/")[0] for _, target in moves}:
            self.make_folder(parent)
        _run_concurrently(
            self.rename,
            list(chain.from_iterable(_run_concurrently(self._renames, moves))),
        )

    def discard(self, path: str, at_exit: bool = False) -> None:
        """Delete a folder created by ``new_folder``, or a direct child of one. Any other path raises ``ValueError``."""
        if path not in self._made and path.rpartition("/")[0] not in self._made:
            raise ValueError(f"{path} was not made here")
        if at_exit:
            self._hadoop.deleteOnExit(self._path(path))
        else:
            self._hadoop.delete(self._path(path), True)
            self._made.discard(path)

    def _renames(self, source: str, target: str) -> list[Move]:
        """Return the fewest renames that merge ``source`` into ``target``. Relies on Spark's unique data file names."""
        if not self.exists(target):
            return [(source, target)]
        renames = []
        for name in self.data_names(source):
            move = f"{source}/{name}", f"{target}/{name}"
            renames += self._renames(*move) if "=" in name else [move]
        return renames
