"""Write-ahead journal of table changes, so the next run can complete an interrupted write."""

from __future__ import annotations

from collections.abc import Callable

from cabstand.storage.files import FileSystem


class Journal:
    """A journal folder with one entry per in-progress change.

    Each change is fully staged in its entry before the table is modified. ``apply_fn`` receives the change name, the
    entry path (containing the staged ``rows`` folder) and whether an earlier run started it. It must be idempotent.
    """

    def __init__(
        self, fs: FileSystem, folder: str, apply_fn: Callable[[str, str, bool], None]
    ):
        self._files = fs
        self._folder = folder
        self._apply = apply_fn

    def commit(self, change_name: str, stage_fn: Callable[[str], None]) -> None:
        """Call ``stage_fn`` with a staging path to write the change's rows to, then apply the change."""
        entry = self._files.new_folder(self._folder, change_name)
        try:
            stage_fn(f"{entry}/rows")
        except Exception:
            self._files.discard(entry)
            raise
        self._files.mark(f"{entry}/staged")
        self._apply(change_name, entry, False)
        # Delete the marker first so that a partially deleted entry is never mistaken for a staged one.
        self._files.discard(f"{entry}/staged")
        self._files.discard(entry)

    def recover(self) -> list[str]:
        """Replay an earlier run's unfinished changes and return their names. Entries are kept and marked as recovered."""
        change_names = []
        for entry in self.unfinished():
            change_names.append(entry.rpartition("/")[2].rpartition("-")[0])
            self._apply(change_names[-1], entry, True)
            self._files.mark(f"{entry}/recovered")
        return change_names

    def unfinished(self) -> list[str]:
        """Return the entries that are fully staged but may be only partially applied."""
        entries = (f"{self._folder}/{name}" for name in self._files.names(self._folder))
        exists = self._files.exists
        return [
            entry
            for entry in entries
            if exists(f"{entry}/staged") and not exists(f"{entry}/recovered")
        ]
