"""A versioned Parquet archive with appends and upserts that rewrite only the affected days.

Each change is committed atomically as a new version, so an interrupted write leaves either the old
archive or the new one. A version either *appends* rows or *rewrites* all rows of some days. Every
row is stored with its day and version, and is active unless a later version has rewritten that day.
The latest version's state file records the append versions and the version that last rewrote each
day, so existing files are never modified.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.columns import all_of
from tarmac.operators.joins import join_lookup
from tarmac.operators.upsert import upsert
from tarmac.runtime import collect_bounded, create_local_df
from tarmac.sources.delimited import GOOD
from tarmac.sources.folders import (
    Folder,
    VersionedFolder,
    read_parquet,
    read_schema,
    write_schema,
)

_STATE_FILE = "_state.json"

# Exclusive upper bound on day keys. Invalid dates map into the same range, which bounds the number
# of distinct keys.
_DAY_KEY_MODULUS = 2**22


@dataclass
class _ArchiveState:
    """Archive metadata stored with each version.

    `rewrites` maps each rewritten day to its latest version. `keys` and `order` are the key and
    ordering columns used for corrections.
    """

    date: list[str]
    keys: list[str] = field(default_factory=list)
    order: list[str] = field(default_factory=list)
    additions: list[int] = field(default_factory=list)
    rewrites: dict[str, int] = field(default_factory=dict)
    version: int = -1


class RevisedArchive:
    """A versioned archive. Creating one requires `date_columns`: year, month and day."""

    def __init__(
        self, spark: SparkSession, path: str, date_columns: Sequence[str] = ()
    ):
        self._spark = spark
        self._date = list(date_columns)
        self.versions = VersionedFolder(Folder(spark, path))

    def exists(self) -> bool:
        return (self._folder(0) / _STATE_FILE).exists()

    @contextmanager
    def adding(self, df: DataFrame) -> Iterator[str]:
        """Append rows as a new version and yield its staging directory for sidecar files.

        Rows are stored under `rows`, partitioned by `status`, and only valid ones are active. Rows
        whose key has already been corrected are also inactive: a correction takes precedence
        regardless of arrival order.
        """
        state = self._state()
        version = F.lit(state.version + 1)
        if state.rewrites:
            is_corrected = all_of(F.col(name).isNotNull() for name in state.order)
            corrected_df = self._read(state, state.rewrites.values()).filter(
                is_corrected
            )
            corrected_keys_df = corrected_df.select(
                *state.keys, F.lit(-1).alias("_version")
            )
            df = join_lookup(df, corrected_keys_df, state.keys)
            version = F.coalesce("_version", version)
        state.additions.append(state.version + 1)
        with self._publishing(state, df.withColumn("_version", version)) as staging_dir:
            yield staging_dir

    def correct(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        initial_df: DataFrame | None = None,
    ) -> None:
        """Upsert the latest update for each key, as ordered by `order_by`.

        The keys must include the date columns, and updates with a null key are quarantined.
        Corrected rows retain their `order_by` values, so out-of-order and replayed updates are
        safe. A new archive is initialized from `initial_df`, with updates applied in the same write.
        """
        state = self._state()
        if not set(state.date) <= set(keys):
            raise ValueError(f"the keys must include the date, {', '.join(state.date)}")
        if (initial_df is None) == (state.version < 0):
            raise ValueError("first rows are needed to start an archive, and only then")
        has_complete_key = all_of(F.col(key).isNotNull() for key in keys)
        valid_df = updates_df.filter(has_complete_key)
        affected_days_df = valid_df.select(_compute_day_key(state.date)).distinct()
        days = [
            str(day)
            for day in collect_bounded(affected_days_df, _DAY_KEY_MODULUS, "days")
            .column(0)
            .to_pylist()
        ]

        if initial_df is None:
            target_df = self._read(state, days=days)
        else:
            target_df, state.additions = initial_df, [0]
        target_df = target_df.unionByName(valid_df.limit(0), allowMissingColumns=True)
        valid_df = valid_df.unionByName(target_df.limit(0), allowMissingColumns=True)
        metadata_columns = {"status": F.lit(GOOD), "_version": F.lit(state.version + 1)}
        merged_df = upsert(target_df, valid_df, keys, order_by).withColumns(
            metadata_columns
        )

        state.keys, state.order = list(keys), list(order_by)
        state.rewrites |= dict.fromkeys(days, state.version + 1)
        with self._publishing(state, merged_df) as staging_dir:
            updates_df.filter(~has_complete_key).write.parquet(
                f"{staging_dir}/set_aside"
            )

    def rows(self) -> DataFrame:
        """Return the active rows. Requires no shuffle."""
        return self._read(self._state())

    def set_aside(self) -> DataFrame:
        """Return the distinct updates quarantined for null keys. Requires a prior correction."""
        return self._spark.read.parquet(
            f"{self.versions.folder.path}/v*/set_aside"
        ).distinct()

    def _state(self) -> _ArchiveState:
        if versions := self.versions.numbers():
            return _ArchiveState(
                **json.loads(self._folder(versions[-1]).read_note(_STATE_FILE))
            )
        if self.versions.folder.names():
            raise FileExistsError(f"{self.versions.folder.path} holds something else")
        return _ArchiveState(self._date)

    def _folder(self, version: int) -> Folder:
        return Folder(self._spark, self.versions.path(version))

    @contextmanager
    def _publishing(self, state: _ArchiveState, df: DataFrame) -> Iterator[str]:
        existing_schema = (
            read_schema(self._folder(state.version))
            if state.version >= 0
            else StructType()
        )
        new_fields = df.drop(
            "status", "line", "_version", *existing_schema.names
        ).schema
        state.version += 1
        with self.versions.publishing(state.version) as staging_dir:
            # Sort by day so that readers can use Parquet statistics to skip other days' pages.
            output_df = df.withColumn("_day", _compute_day_key(state.date))
            output_df = output_df.sortWithinPartitions("status", "_day")
            output_df.write.parquet(f"{staging_dir}/rows", partitionBy="status")
            yield staging_dir
            write_schema(
                Folder(self._spark, staging_dir),
                StructType([*existing_schema, *new_fields]),
            )
            Folder(self._spark, staging_dir).write_note(
                _STATE_FILE, json.dumps(asdict(state))
            )

    def _read(
        self, state: _ArchiveState, versions=None, days: list[str] | None = None
    ) -> DataFrame:
        """Read the active rows, optionally filtered to the given versions or days."""
        if state.version < 0:
            raise FileNotFoundError(f"{self.versions.folder.path} holds no archive")
        versions = sorted(set(versions or [*state.additions, *state.rewrites.values()]))
        paths = [
            path
            for n in versions
            for path in self._folder(n).find(f"rows/status={GOOD}")
        ]
        schema = read_schema(self._folder(state.version))
        storage_schema = (
            StructType([*schema]).add("_day", "integer").add("_version", "integer")
        )
        df = read_parquet(self._spark, paths, storage_schema)
        if days is not None:
            df = df.filter(f"_day IN ({', '.join(days) or 'NULL'})")
        if state.rewrites:
            latest_versions = [
                (int(day), version) for day, version in state.rewrites.items()
            ]
            latest_versions = create_local_df(
                self._spark, latest_versions, "_day int, _newest int"
            )
            is_superseded = (df["_day"] == latest_versions["_day"]) & (
                F.col("_version") < F.col("_newest")
            )
            df = df.join(F.broadcast(latest_versions), is_superseded, "left_anti")
        return df.select(*schema.names)


def _compute_day_key(date_columns: Sequence[str]) -> Column:
    year, month, day = (F.col(name).cast("long") for name in date_columns)
    return F.pmod((year * 12 + month) * 31 + day, F.lit(_DAY_KEY_MODULUS)).cast("int")
