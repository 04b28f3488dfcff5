"""Replace multiple folders in a single transaction that can be resumed after an interruption."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from starloom.runtime.storage import Storage

PENDING_FOLDER = "_pending"
RETIRED_FOLDER = "_retired"
MOVES_FILE = "moves.json"


@dataclass(frozen=True)
class Change:
    """An ordered list of moves that publish or retire folders. Paths are relative to the root."""

    staging: str
    moves: list[tuple[str, str]] = field(default_factory=list)

    def staged(self, folder: str) -> str:
        """Return the staging path for the data that will be published as `folder`."""
        return f"{self.staging}/new/{folder}"

    def publish(self, folder: str) -> None:
        self.moves.append((f"{PENDING_FOLDER}/new/{folder}", folder))

    def retire(self, folder: str) -> None:
        self.moves.append((folder, f"{PENDING_FOLDER}/old/{folder}"))


class FolderSwaps:
    """Transactional folder swaps for the tables under one root. Supports one writer at a time.

    New folders are staged first, then committed along with a manifest of moves in a single rename.
    Only the moves, which are also renames, run after the commit. Retired folders are archived in
    `_retired`, outside any table, where the owner may delete them. New folders must not reuse
    existing names.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._storage = Storage(spark, root)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Yield a `Change` and commit it on exit. If the `with` block raises, nothing changes."""
        with self._storage.staging_folder(self._root) as staging_dir:
            change = Change(staging_dir)
            yield change
            self._storage.write_text(
                f"{staging_dir}/{MOVES_FILE}", json.dumps(change.moves)
            )
            self._storage.rename(staging_dir, f"{self._root}/{PENDING_FOLDER}")
        self.finish()

    def finish(self) -> None:
        """Apply any pending moves left by an interrupted change. Call this before reading."""
        pending_dir = f"{self._root}/{PENDING_FOLDER}"
        if not self._storage.exists(pending_dir):
            return
        for source, target in json.loads(
            self._storage.read_text(f"{pending_dir}/{MOVES_FILE}")
        ):
            if self._storage.exists(f"{self._root}/{source}"):
                self._move(source, target)
        self._move(PENDING_FOLDER, f"{RETIRED_FOLDER}/{uuid.uuid4().hex}")

    def _move(self, source: str, target: str) -> None:
        self._storage.make_folder(posixpath.dirname(f"{self._root}/{target}"))
        self._storage.rename(f"{self._root}/{source}", f"{self._root}/{target}")
