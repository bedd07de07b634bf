"""Crash-safe replacement of history files with compacted files that contain the same rows.

Each swap is staged in its own directory, with the new files in `new` and a manifest of the files they replace in
`replaced`. Renaming that directory to the next sequence number under `_compactions` commits it. After that, any
reader of the history first completes the pending moves. Replaced files are moved to the swap's `old` directory.
"""

import uuid
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage import Folder, OwnedFolder

COMPACTIONS_DIR = "_compactions"


class CompactionSwap:
    """A staged, uncommitted swap. It must be created before listing the files to replace."""

    def __init__(self, spark: SparkSession, history: str):
        self._spark, self._history = spark, history
        self._number = (
            max(
                map(int, Folder(spark, f"{history}/{COMPACTIONS_DIR}").names("[0-9]*")),
                default=0,
            )
            + 1
        )
        self._draft = OwnedFolder(
            spark, f"{history}/{COMPACTIONS_DIR}/pending-{uuid.uuid4().hex}"
        )
        self.new_files = f"{self._draft.uri()}/new"

    def commit(self, manifest_df: DataFrame) -> str:
        """Replace the files listed in `manifest_df` with `new_files`, and return the directory holding the old files.

        The manifest is one column of paths relative to the history root. Raises `FileExistsError` if another swap
        committed first.
        """
        swap_dir = f"{self._history}/{COMPACTIONS_DIR}/{self._number}"
        manifest_df.toDF("path").write.parquet(f"{self._draft.uri()}/replaced")
        self._draft.rename(swap_dir)
        complete_swaps(self._spark, self._history)
        return f"{swap_dir}/old"

    def abandon(self) -> None:
        self._draft.remove()


def complete_swaps(spark: SparkSession, history: str) -> None:
    """Finish the pending file moves of committed swaps, one step partition at a time. Safe to call concurrently."""
    compactions_dir = Folder(spark, f"{history}/{COMPACTIONS_DIR}")
    if Folder(spark, history).is_file() or compactions_dir.count(
        "[0-9]*"
    ) == compactions_dir.count("[0-9]*/done"):
        return
    for swap_dir in compactions_dir.glob("[0-9]*"):
        if not Folder(spark, f"{swap_dir}/done").exists():
            _complete_swap(spark, history, swap_dir)


def _complete_swap(spark: SparkSession, history: str, swap_dir: str) -> None:
    def move_new_files(partition_dir: str) -> None:
        for name in Folder(spark, f"{swap_dir}/new/{partition_dir}").names("*.parquet"):
            Folder(spark, f"{swap_dir}/new/{partition_dir}/{name}").rename_once(
                f"{history}/{partition_dir}/{name}"
            )

    replaced_paths = (
        row.path
        for row in spark.read.parquet(f"{swap_dir}/replaced")
        .orderBy("path")
        .toLocalIterator()
    )
    for top_level_dir, paths in groupby(
        replaced_paths, lambda path: path.partition("/")[0]
    ):
        for path in paths:
            Folder(spark, f"{history}/{path}").rename_once(f"{swap_dir}/old/{path}")
        move_new_files(top_level_dir)
    for partition_dir in Folder(spark, f"{swap_dir}/new").names("step=*"):
        move_new_files(partition_dir)
    Folder(spark, f"{swap_dir}/done").create()
