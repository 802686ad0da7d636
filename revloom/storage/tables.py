"""Versioned tables with atomic commits and snapshot reads.

Plain Parquet has no atomic overwrite, and a job cannot overwrite the folder it reads. Every write therefore goes to
a new folder, and is committed by a small versioned pointer file that lists the table's data folders:

    <table>/data/<write id>/part=<period or batch>/...
    <table>/versions/<n>.json

A write that fails midway is never committed and leaves the table unchanged. Only one application may write to a
table at a time. Files are never deleted; `Table.unused_folders` lists what a retention job may remove.

Merge cost scales with the batch: existing rows are filtered by the batch's keys rather than shuffled, and only
folders with matching rows are rewritten. Small folders are compacted as they accumulate to keep the pointer small.
"""

import json
import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, regexp_extract
from pyspark.sql.types import StructType

from revloom.functions.dates import period_start
from revloom.operators.merging import merge_rows, schema_changes, sync_columns
from revloom.operators.ranking import latest_rows
from revloom.operators.skew import broadcast_if_small, fits_broadcast
from revloom.operators.stacking import union_by_name
from revloom.session import literal_rows
from revloom.storage.files import Folder
from revloom.storage.scratch import materialized, new_folder

log = logging.getLogger(__name__)

CommitMetadata = Mapping[str, str]

# Spark's partition name for null values. Also used for all rows of an unpartitioned table.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The per-partition compaction threshold, and how many recent batches stay uncompacted so they can be replayed.
MAX_FOLDERS, REPLAYABLE_BATCHES = 16, 16
_POINTER_LOCK, _COMPACTION_LOCK = Lock(), Lock()


@dataclass(frozen=True)
class PeriodPartitioning:
    """Partitioning by the calendar period of a date column, which keeps the number of partitions small.

    Each task writes one file per period in its data. For writes that span many periods, set `gather` to rebalance
    the rows by period first and avoid producing many small files.
    """

    column: str
    grain: str
    gather: bool = False

    def period(self) -> Column:
        return period_start(self.column, self.grain)

    def partitions_of(self, df: DataFrame) -> list[str]:
        return [
            str(start or DEFAULT_PARTITION)
            for (start,) in df.select(self.period()).distinct().collect()
        ]


@dataclass(frozen=True)
class _Pointer:
    schema: dict
    layout: str | None
    folders: list[str]
    notes: dict[str, str]


def _partition_of(folder: str) -> str:
    return folder.partition("/part=")[2]


class Table:
    """A versioned table. Each write is committed atomically, together with its commit metadata (`notes`)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PeriodPartitioning | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.file_format = file_format
        self._versions = Folder(spark, f"{path}/versions")

    def exists(self) -> bool:
        return self._versions.has("1.json")

    def version(self) -> int:
        """Return the number of commits. Uses binary search, since streaming creates many pointer files."""
        upper_bound = 1
        while self._versions.has(f"{upper_bound}.json"):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._versions.has(f"{version}.json"),
        )

    def notes(self) -> CommitMetadata:
        """Return the metadata of the latest commit."""
        return self._pointer().notes if self.exists() else {}

    def folders(self) -> list[str]:
        """List the data folders of the current version, for readers outside this library."""
        return [f"{self.path}/data/{folder}" for folder in self._pointer().folders]

    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded or uncommitted writes. Safe to delete once no job is using the table."""
        write_dirs = [
            f"{self.path}/data/{name}"
            for name in Folder(self.spark, f"{self.path}/data").names()
        ]
        all_paths = {
            f"{write_dir}/{name}"
            for write_dir in write_dirs
            for name in Folder(self.spark, write_dir).names()
        }
        return sorted(
            all_paths
            - {f"{write_dir}/_SUCCESS" for write_dir in write_dirs}
            - set(self.folders())
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes do not change the result."""
        return self._read(
            lambda folder: partitions is None or _partition_of(folder) in partitions
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table on all columns of `keys_df`, which should be cheap to recompute."""
        return self._candidates(keys_df).join(
            broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        )

    def not_stored(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        if not self.exists():
            return df
        return df.join(self.matching(df.select(*keys)), list(keys), "left_anti").select(
            *df.columns
        )

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the new snapshot."""
        self._point(df.schema, self._write(df), None, notes)
        return self.read()

    def append(self, df: DataFrame) -> None:
        self._point(df.schema, self._write(df), lambda folder: False, None)
        self._compact()

    def put_batch(self, df: DataFrame, batch_id: str) -> None:
        """Append `df` as the partition named `batch_id`. Replaying a recent batch overwrites its partition."""
        self._point(
            df.schema,
            self._write(df, batch_id),
            lambda folder: _partition_of(folder) == batch_id,
            None,
        )
        self._compact()

    def upsert(
        self, batch: DataFrame, keys: Sequence[str], notes: CommitMetadata | None = None
    ) -> None:
        """Replace existing rows that match the batch on `keys`, and insert the rest of the batch."""
        if not self.exists():
            self.replace(batch, notes)
            return
        with materialized(batch) as df:
            self.replace_keys(df.select(*keys), df, notes)

    def replace_keys(
        self,
        stale_keys: DataFrame,
        batch: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Delete the rows matching `stale_keys` and insert the batch. Only folders with deleted rows are rewritten.

        If the batch's schema differs, the whole table is rewritten with that schema.
        """
        if not self.exists():
            self.replace(batch, notes)
            return
        if is_broadcast := fits_broadcast(stale_keys):
            stale_keys = broadcast(stale_keys)
        if changes := schema_changes(existing := self.read(), batch):
            log.info("%s takes on a new schema: %s", self.path, changes)
            self.replace(
                merge_rows(sync_columns(existing, batch), stale_keys, batch), notes
            )
            return
        folder = regexp_extract(
            "_metadata.file_path", "([^/]+/part=[^/]+)/[^/]+$", 1
        ).alias("_folder")
        affected_folders = set()
        if (candidates := self._candidates(stale_keys, existing)).inputFiles():
            matched = candidates.select(folder, *stale_keys.columns).join(
                stale_keys, stale_keys.columns, "left_semi"
            )
            affected_folders = {
                name for (name,) in matched.select("_folder").distinct().collect()
            }
        # A broadcast join leaves existing rows clustered by period, so only the batch needs rebalancing.
        if is_broadcast:
            batch = self._gathered(batch)
        merged = (
            merge_rows(self._read(affected_folders.__contains__), stale_keys, batch)
            if affected_folders
            else batch
        )
        self._point(
            merged.schema,
            self._write(merged, is_gathered=is_broadcast),
            affected_folders.__contains__,
            notes,
        )
        self._compact()

    def keep_latest(
        self, batch: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
    ) -> None:
        """Upsert the latest row per key if it is new or newer than the stored row. Duplicates cause no rewrites."""
        if not self.exists():
            self.replace(latest_rows(batch, keys, version_cols))
            return
        existing = self.matching(batch.select(*keys)).select(
            *keys, *version_cols, lit(True).alias("_is_stored")
        )
        latest = latest_rows(
            union_by_name([batch, existing]), keys, [*version_cols, "_is_stored"]
        )
        self.upsert(latest.filter(col("_is_stored").isNull()).drop("_is_stored"), keys)

    def _candidates(
        self, keys_df: DataFrame, snapshot: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, pruning partitions if `keys_df` includes the partitioning column."""
        if self.layout and self.layout.column in keys_df.columns:
            return self.read(self.layout.partitions_of(keys_df))
        return self.read() if snapshot is None else snapshot

    def _read(self, folder_filter: Callable[[str], bool]) -> DataFrame:
        pointer = self._pointer()
        schema = StructType.fromJson(pointer.schema)
        if not (
            paths := [
                f"{self.path}/data/{folder}"
                for folder in filter(folder_filter, pointer.folders)
            ]
        ):
            return literal_rows(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .load(paths, self.file_format)
        )

    def _compact(self) -> None:
        """Compact partitions that exceed `MAX_FOLDERS`.

        The largest folders are skipped while each is bigger than all smaller ones combined, so a row is rewritten
        a logarithmic number of times. Batches too old to replay are treated as one partition.
        """
        with _COMPACTION_LOCK:
            pointer = self._pointer()
            partitions = defaultdict(list)
            for folder in (
                pointer.folders
                if self.layout
                else pointer.folders[:-REPLAYABLE_BATCHES]
            ):
                partitions[
                    _partition_of(folder) if self.layout else DEFAULT_PARTITION
                ].append(folder)
            for partition, folders in partitions.items():
                if len(folders) > MAX_FOLDERS:
                    sizes = {
                        folder: Folder(self.spark, f"{self.path}/data/{folder}").size()
                        for folder in folders
                    }
                    while len(sizes) > 2 and 2 * max(sizes.values()) > sum(
                        sizes.values()
                    ):
                        del sizes[max(sizes, key=sizes.get)]
                    df = self._read(sizes.__contains__).hint("rebalance")
                    self._point(
                        df.schema,
                        self._write(df, partition),
                        sizes.__contains__,
                        pointer.notes,
                    )

    def _gathered(self, df: DataFrame) -> DataFrame:
        if not (self.layout and self.layout.gather):
            return df
        return (
            df.withColumn("part", self.layout.period())
            .hint("rebalance", "part")
            .select(*df.columns)
        )

    def _write(
        self, df: DataFrame, partition: str | None = None, is_gathered: bool = False
    ) -> list[str]:
        write_id = uuid4().hex
        options = {"format": self.file_format, "ignoreNullFields": False}
        if partition or self.layout is None:
            folder = f"{write_id}/part={partition or DEFAULT_PARTITION}"
            df.write.save(f"{self.path}/data/{folder}", **options)
            return [folder]
        target = f"{self.path}/data/{write_id}"
        output_df = df if is_gathered else self._gathered(df)
        output_df.withColumn("part", self.layout.period()).write.save(
            target, partitionBy="part", **options
        )
        return [
            f"{write_id}/{name}"
            for name in Folder(self.spark, target).names()
            if name.startswith("part=")
        ]

    def _pointer(self) -> _Pointer:
        if not (version := self.version()):
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return _Pointer(**json.loads(self._versions.read_text(f"{version}.json")))

    def _point(
        self,
        schema: StructType,
        added: list[str],
        should_drop: Callable[[str], bool] | None,
        notes: CommitMetadata | None,
    ) -> None:
        """Commit the next version. `should_drop` selects the existing folders to drop; None drops all of them."""
        layout = self.layout and f"{self.layout.grain} of {self.layout.column}"
        with _POINTER_LOCK:
            version, retained = self.version(), []
            if version and should_drop is not None:
                current = self._pointer()
                if current.layout != layout:
                    raise ValueError(
                        f"{self.path} is laid out by {current.layout}; only `replace` can change that"
                    )
                retained = [
                    folder for folder in current.folders if not should_drop(folder)
                ]
            pointer = _Pointer(
                schema.jsonValue(), layout, retained + added, dict(notes or {})
            )
            self._versions.create_text(
                f"{version + 1}.json", json.dumps(asdict(pointer))
            )


class Store:
    """A folder of tables. `root` defaults to a new folder under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_folder(spark, "store")
        log.info("storing tables in %s", self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        layout: PeriodPartitioning | None = None,
        file_format: str = "parquet",
    ) -> Table:
        return Table(self.spark, self.path(name), layout, file_format)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()
