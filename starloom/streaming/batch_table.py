"""A streaming sink table that compacts micro-batches to limit the number of folders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starloom.sources.folder_tables import FolderTable

COMPACTION_FACTOR = 8


class BatchTable(FolderTable):
    """A table with tiered compaction: eight loads at one level are merged into one at the next.

    The folder count and write amplification grow only logarithmically with the number of batches.
    A compacted load is named after its last batch and its level, and supersedes all lower-level
    loads up to that batch. Those loads are retired, so any read already in progress must restart.
    """

    def loads(self) -> list[str]:
        active_ids = []
        for load_id in super().loads():
            active_ids = [
                prev_id
                for prev_id in active_ids
                if _compaction_level(prev_id) >= _compaction_level(load_id)
            ] + [load_id]
        return active_ids

    def has_batch(self, batch_id: int) -> bool:
        return any(load_id >= _batch_id(batch_id) for load_id in self.loads())

    def last_note(self) -> dict:
        """Return the latest batch's metadata, or an empty dict if there are no batches."""
        load_ids = self.loads()
        return self.note(load_ids[-1]) if load_ids else {}

    def append_batch(
        self,
        batch_df: DataFrame,
        batch_id: int,
        note: Mapping[str, object] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append a micro-batch unless it is already committed, then run any pending compaction."""
        self.create(batch_df.schema)
        if not self.has_batch(batch_id):
            self.append(batch_df, _batch_id(batch_id), note, partition_by)
        while len(load_ids := self._lowest_level()) >= COMPACTION_FACTOR:
            compacted_id = f"{load_ids[-1].partition('.')[0]}.{_compaction_level(load_ids[-1]) + 1}"
            self.append(
                self.read(load_ids), compacted_id, self.note(load_ids[-1]), partition_by
            )
        self.retire(set(super().loads()) - set(self.loads()))

    def _lowest_level(self) -> list[str]:
        load_ids = self.loads()
        return [
            load_id
            for load_id in load_ids
            if _compaction_level(load_id) == _compaction_level(load_ids[-1])
        ]


def _batch_id(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def _compaction_level(load_id: str) -> int:
    return int(load_id.partition(".")[2] or 0)
