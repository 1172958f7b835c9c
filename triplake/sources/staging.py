"""Crash-safe, all-or-nothing commits across multiple folders.

New data is written to a hidden staging folder. The renames that publish it are saved to a journal,
which is the commit point, and then applied. If a run is interrupted, the next writer replays its
journal. Replaced folders are archived under `_retired` rather than deleted.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from triplake.sources import files
from triplake.sources.files import Move, ManagedFolder

log = logging.getLogger(__name__)

_STAGING, _RETIRED = "_staging", "_retired"
_MOVES, _FINISHED = "moves.json", "finished.json"


def archive_previous_attempt(spark: SparkSession, layer_dir: str, name: str) -> None:
    """Archive any output from a previous attempt so that its path can be reused."""
    if files.exists(spark, f"{layer_dir}/{name}"):
        files.move(
            spark, f"{layer_dir}/{name}", f"{layer_dir}/{_RETIRED}/{uuid4().hex}/{name}"
        )


class StagedChange:
    """Collects staged folders and the moves that will publish them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.moves: list[Move] = []
        self.folders: list[ManagedFolder] = []

    def new_folder(self, layer_dir: str) -> ManagedFolder:
        """Return a hidden staging folder inside the layer, so both are on the same file system."""
        folder = ManagedFolder(self.spark, f"{layer_dir}/{_STAGING}")
        self.folders.append(folder)
        return folder

    def move(self, source: str, target: str) -> None:
        self.moves.append(
            Move(
                *(files.to_absolute_uri(self.spark, path) for path in (source, target))
            )
        )

    def retire(self, layer_dir: str, name: str) -> None:
        """Schedule a folder to be archived on commit, if it exists."""
        if files.exists(self.spark, f"{layer_dir}/{name}"):
            self.move(
                f"{layer_dir}/{name}",
                f"{layer_dir}/{_RETIRED}/{self.folders[0].name}/{name}",
            )


class StagingArea:
    """Coordinates commits to one layer and any other paths that must change with it.

    A change stays pending until the `on_publish` callback has been called with its moves.
    """

    def __init__(
        self,
        spark: SparkSession,
        layer_dir: str,
        on_publish: Callable[[list[Move]], None] | None = None,
    ) -> None:
        self.spark = spark
        self.layer = layer_dir
        self._announce = on_publish

    @contextmanager
    def change(self) -> Iterator[StagedChange]:
        """Stage a change in a `with` block and commit it if the block exits without an error."""
        self.finish()
        change = StagedChange(self.spark)
        journal = change.new_folder(self.layer)
        try:
            yield change
        except Exception:
            for folder in change.folders:
                folder.remove()
            raise
        files.create_json(self.spark, f"{journal.location}/{_MOVES}", change.moves)
        self._carry_out(change.moves)
        journal.remove_file(_MOVES)
        for folder in change.folders:
            folder.remove()

    def pending_moves(self) -> list[Move]:
        """Return all moves, applied or not, of in-progress or interrupted commits."""
        return [
            move
            for journal_dir in self._unfinished()
            for move in self._moves(journal_dir)
        ]

    def finish(self) -> None:
        """Recover interrupted commits by replaying their journals."""
        for journal_dir in self._unfinished():
            log.warning("finishing the stopped change in %s", journal_dir)
            self._carry_out(self._moves(journal_dir))
            files.create_json(self.spark, f"{journal_dir}/{_FINISHED}", True)

    def _carry_out(self, moves: list[Move]) -> None:
        for move in moves:
            files.move(self.spark, *move)
        if self._announce:
            self._announce(moves)

    def _moves(self, journal_dir: str) -> list[Move]:
        return [
            Move(*paths)
            for paths in files.read_json(self.spark, f"{journal_dir}/{_MOVES}")
        ]

    def _unfinished(self) -> list[str]:
        staging_dir = f"{self.layer}/{_STAGING}"
        folders = (
            f"{staging_dir}/{name}"
            for name in files.list_folder(self.spark, staging_dir)
        )
        return [
            folder
            for folder in folders
            if files.exists(self.spark, f"{folder}/{_MOVES}")
            and not files.exists(self.spark, f"{folder}/{_FINISHED}")
        ]
