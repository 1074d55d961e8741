"""A keyed, merge-on-read Parquet table maintained by a streaming job."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright.sources import files

_BATCH_MARKER_PREFIX = "_batch_"


@dataclass(frozen=True)
class MergedTable:
    """A snapshot plus deltas from later micro-batches, which ``merge`` reduces to one row per key.

    Every ``snapshot_every``-th micro-batch writes a new snapshot; the others write only their deltas, which avoids
    rewriting a large table on every batch. With ``snapshot_every=1``, the latest folder always holds the full table.

    Micro-batches rotate through ``2 * snapshot_every`` folders and add a commit marker once a write completes. Readers
    therefore never see a partial write, and a replayed micro-batch finds the output of earlier batches intact.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 1

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/part-{batch_id % (2 * self.snapshot_every)}"

    def _unmerged(self, batch_id: int) -> DataFrame:
        """Read the latest snapshot and all subsequent deltas as of ``batch_id``."""
        snapshot_id = batch_id - batch_id % self.snapshot_every
        return self.spark.read.parquet(
            *map(self._folder, range(snapshot_id, batch_id + 1))
        )

    def update(self, changes_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            changes_df = changes_df.unionByName(
                self._unmerged(batch_id - 1), allowMissingColumns=True
            )
        self.merge(changes_df).write.parquet(self._folder(batch_id), mode="overwrite")
        files.write_text(
            self.spark, f"{self._folder(batch_id)}/{_BATCH_MARKER_PREFIX}{batch_id}", ""
        )

    def read(self) -> DataFrame:
        """Return the current state of the table. Filters on the key are pushed down to the file scan."""
        markers = files.glob_names(
            self.spark, f"{self.path}/part-*/{_BATCH_MARKER_PREFIX}*"
        )
        if not markers:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        latest_batch_id = max(
            int(marker.removeprefix(_BATCH_MARKER_PREFIX)) for marker in markers
        )
        df = self._unmerged(latest_batch_id)
        return self.merge(df) if latest_batch_id % self.snapshot_every else df
