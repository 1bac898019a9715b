"""An append-only table that deduplicates a stream, no matter how late or often a row arrives."""

import json
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.sources.folders import Folder, VersionedFolder, read_parquet

MAX_BROADCAST_IDS = 1_000_000

_RANGES_FILE = "_ranges.json"
_SPAN_BITS = 12


class DeduplicationStore:
    """Deduplicates rows by an integer ID. Rows that share an ID must be identical.

    A watermark would drop or duplicate rows that arrive past its threshold, and Spark's streaming
    deduplication sends all duplicates of an ID to one task. This store collapses duplicates before
    the shuffle and indexes seen IDs in *runs*: sorted files with min/max metadata for each file.

    Runs are compacted as in an LSM tree, following the carries of a binary counter. After n batches
    there are at most log2(n) runs, and each ID has been rewritten at most that many times. A batch
    reads only the files whose range contains some of its IDs, so one very old ID costs one file.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str):
        self._spark = spark
        self._id = id_column
        self._batches = VersionedFolder(Folder(spark, path))
        self._runs = VersionedFolder(Folder(spark, path) / "ids")

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the rows with unseen IDs. A replayed batch returns the same rows.

        Batch IDs must be consecutive, starting from 0.
        """
        if not self._batches.has(batch_id):
            new_df = distinct_df = batch_df.distinct()
            try:
                if batch_id:
                    self._merge_run(batch_id)
                    seen_df = self.ids_seen(
                        distinct_df.persist().select(self._id), batch_id
                    )
                    new_df = distinct_df.join(seen_df, self._id, "left_anti")
                with self._batches.publishing(batch_id) as staging_dir:
                    new_df.write.parquet(staging_dir)
            finally:
                distinct_df.unpersist()
        return read_parquet(
            self._spark, [self._batches.path(batch_id)], batch_df.schema
        )

    def rows(self, schema: StructType | str) -> DataFrame:
        return read_parquet(self._spark, self._batches.paths(), schema)

    def ids_seen(self, ids: DataFrame, n_batches: int) -> DataFrame:
        """Look up `ids` in the first `n_batches` batches. May also return other stored IDs."""
        min_id, max_id, count = ids.agg(
            F.min(self._id), F.max(self._id), F.count(self._id)
        ).first()
        paths = []
        if count:
            bucket = F.shiftright(
                self._id, max((max_id - min_id).bit_length() - _SPAN_BITS, 0)
            )
            id_ranges = sorted(
                ids.groupBy(bucket).agg(F.min(self._id), F.max(self._id)).collect()
            )
            for run in _get_covering_runs(n_batches):
                folder = Folder(self._spark, self._runs.path(run))
                for name, file_min, file_max in json.loads(
                    folder.read_note(_RANGES_FILE)
                ):
                    index = bisect_left(
                        id_ranges, file_min, key=lambda id_range: id_range[2]
                    )
                    if index < len(id_ranges) and id_ranges[index][1] <= file_max:
                        paths.append(f"{folder.path}/{name}")
        seen_df = self._ids_in(paths)
        # Broadcast small batches to avoid shuffling the stored IDs.
        return (
            seen_df.join(F.broadcast(ids), self._id, "semi")
            if count <= MAX_BROADCAST_IDS
            else seen_df
        )

    def _merge_run(self, n_batches: int) -> None:
        """Publish the run ending at batch `n_batches - 1`, compacting the runs it supersedes."""
        if self._runs.has(n_batches):
            return
        superseded_runs = set(_get_covering_runs(n_batches - 1)) - set(
            _get_covering_runs(n_batches)
        )
        paths = [
            self._batches.path(n_batches - 1),
            *map(self._runs.path, superseded_runs),
        ]
        with self._runs.publishing(n_batches) as staging_dir:
            self._ids_in(paths).orderBy(self._id).write.parquet(staging_dir)
            by_file = self._ids_in([staging_dir]).groupBy("_metadata.file_name")
            ranges = by_file.agg(F.min(self._id), F.max(self._id)).dropna().collect()
            Folder(self._spark, staging_dir).write_note(
                _RANGES_FILE, json.dumps(ranges)
            )
        for run in superseded_runs:
            self._runs.retire(run)

    def _ids_in(self, paths: list[str]) -> DataFrame:
        return read_parquet(self._spark, paths, f"`{self._id}` long")


def _get_covering_runs(n_batches: int) -> list[int]:
    """Return the runs covering the first `n_batches`, newest first. Run n ends at batch n - 1."""
    return (
        [n_batches, *_get_covering_runs(n_batches & (n_batches - 1))]
        if n_batches
        else []
    )
