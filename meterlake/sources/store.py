"""Atomic multi-table commits: readers see all of a change or none of it.

Spark's overwrite mode deletes the old table before the new one is complete, and cannot update two tables
atomically. Every write therefore goes to a new folder, and a small JSON manifest, written last, lists the
folders that make up the new version::

    <root>/api_requests/load=<id>/event_date=2026-02-03/part-....parquet
    <root>/_versions/0000000007.json

A job that fails before committing has no visible effect. Committed files are immutable, so readers get snapshot
isolation. Renaming the manifest into place resolves conflicts between concurrent writers; on a file system without
exclusive rename (local disks, most object stores), run one writer per root at a time.

Only folders written by the running application are ever deleted, and only after they are superseded. Superseded
folders from earlier runs are listed so that the storage owner can expire them.
"""

import json
import threading
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, split_part
from pyspark.sql.types import StructType

from meterlake.functions.numbers import as_column
from meterlake.schemas import quoted
from meterlake.session import create_small_dataframe, run_concurrently
from meterlake.sources.files import Folder

_VERSIONS_DIR = "_versions"
_ARCHIVE_NAME = "_earlier"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Time allowed for readers of an older version to finish before its superseded folders may be deleted.
GRACE_SECONDS = 3600

# Above 32 folders, Spark runs a listing job with one task per folder. That only pays off for far more folders,
# or on slow storage.
_PARALLEL_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_MAX_DRIVER_LISTED_FOLDERS = 2000
_listing_lock = threading.Lock()

# Maps each (root, table, folder) committed by this application to the time it was superseded, or None if still active.
_own_folders: dict[tuple[str, str, str], float | None] = {}

MergeFunction = Callable[[DataFrame], DataFrame]

# Options shared by readers and writers so that each format round-trips losslessly.
_FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable, so keep each one small.
        "maxRecordsPerFile": "100000",
    },
}


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed; retry the job."""


@dataclass(frozen=True)
class TableLayout:
    """A table's file format, partitioning and sort order. ``partition_by`` names a column of dates or simple labels.

    With ``regroup``, rows are shuffled by partition before writing; otherwise each task would write a file to every
    partition. With only a few partitions, the shuffle is not worth its cost.
    """

    format: str = "parquet"
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    regroup: bool = True


PARQUET = TableLayout()
JSON_LINES = TableLayout("json")
CSV = TableLayout("csv")
TEXT_LINES = TableLayout("text")


@dataclass(frozen=True)
class _TableMetadata:
    layout: dict
    schema: dict
    folders: list[str]


def partition_label(value: Column | str) -> Column:
    """Return the partition label for a value, mapping null to Hive's default partition."""
    return coalesce(as_column(value).cast("string"), lit(_NULL_PARTITION))


def collect_partitions(df: DataFrame, partition_col: Column | str) -> set[str]:
    """Collect the distinct partition labels: one short label per day or month, regardless of the row count."""
    return {
        row[0] for row in df.select(partition_label(partition_col)).distinct().collect()
    }


def _parse_partition_label(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _parse_load_id(folder: str) -> str:
    return folder.partition("/")[0]


def _compaction_level(folder: str) -> int:
    """Return how many times ``Transaction.compact`` has rewritten a folder's rows."""
    return int(_parse_load_id(folder).partition(".")[2] or 0)


@contextmanager
def _driver_side_listing(root: Folder, folders: int) -> Iterator[None]:
    conf = root.spark.conf
    with _listing_lock:
        original_threshold = conf.get(_PARALLEL_LISTING_SETTING)
        if (
            int(original_threshold) < folders <= _MAX_DRIVER_LISTED_FOLDERS
            and root.lists_quickly()
        ):
            conf.set(_PARALLEL_LISTING_SETTING, folders)
        try:
            yield
        finally:
            conf.set(_PARALLEL_LISTING_SETTING, original_threshold)


@dataclass
class VersionMetadata:
    """Version-level metadata stored in the manifest alongside the tables.

    ``last_batch`` is the last micro-batch applied, and ``last_id`` is an upper bound on the row ids in use, if known.
    ``is_result`` indicates that the tables form a single result set, which the next run fully replaces.
    """

    last_batch: int = -1
    last_id: int | None = None
    is_result: bool = False


class Snapshot:
    """One version of the tables under a root. Version 0 is the empty state before the first commit."""

    def __init__(
        self,
        root: Folder,
        version: int,
        tables: Mapping[str, _TableMetadata],
        metadata: VersionMetadata,
    ):
        self.root = root
        self.version = version
        self.marks = replace(metadata)
        self._tables = dict(tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def _folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        folders = self._tables[name].folders if name in self else []
        return [
            folder
            for folder in folders
            if partitions is None or _parse_partition_label(folder) in partitions
        ]

    def layout(self, name: str) -> TableLayout:
        """Return a table's storage layout."""
        return TableLayout(**self._tables[name].layout)

    def partitions(self, name: str) -> set[str]:
        """Return a table's partition labels, or an empty set if the table does not exist."""
        return set(map(_parse_partition_label, self._folders(name)))

    def load_count(self, name: str) -> int:
        """Return the number of separate writes that make up a table."""
        return len(set(map(_parse_load_id, self._folders(name))))

    def paths(self, name: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return the paths of a table's data folders, for external readers."""
        return [
            f"{self.root.path}/{name}/{folder}"
            for folder in self._folders(name, partitions)
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions, using its stored schema."""
        return self._open(name, self._folders(name, partitions))

    def files(self, name: str) -> DataFrame:
        """Return the ``partition``, ``load``, ``path`` and ``bytes`` of each data file in a partitioned table."""
        metadata_cols = {"path": "_metadata.file_path", "bytes": "_metadata.file_size"}
        df = self._open(name, self._folders(name), **metadata_cols)
        files_df = df.select(
            col(self.layout(name).partition_by).alias("partition"), *metadata_cols
        ).distinct()
        return files_df.withColumn("load", split_part("path", lit("/"), lit(-3)))

    def _open(self, name: str, folders: list[str], **extra_cols: str) -> DataFrame:
        if name not in self:
            raise LookupError(
                f"Version {self.version} of {self.root.path} has no table {name!r}"
            )
        table = self._tables[name]
        spark = self.root.spark
        base_path = f"{self.root.path}/{name}"
        schema = StructType.fromJson(table.schema)
        if not folders:
            return create_small_dataframe(spark, schema, []).withColumns(
                dict.fromkeys(extra_cols, lit(None).cast("long"))
            )
        file_format = table.layout["format"]
        reader = (
            spark.read.format(file_format)
            .schema(schema)
            .options(**_FORMAT_OPTIONS[file_format])
        )
        with _driver_side_listing(self.root, len(folders)):
            df = reader.option("basePath", base_path).load(
                [f"{base_path}/{folder}" for folder in folders]
            )
        return df.selectExpr(
            *map(quoted, schema.names),
            *[f"{expr} AS {alias}" for alias, expr in extra_cols.items()],
        )

    def read_like(
        self,
        name: str,
        template_df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist."""
        return self.read(name, partitions) if name in self else template_df.limit(0)

    def added_since(self, base: "Snapshot") -> "Snapshot":
        """Return a snapshot of the same tables containing only the files that are not in ``base``."""
        added = {}
        for name, table in self._tables.items():
            existing = set(base._folders(name))
            added[name] = replace(
                table,
                folders=[folder for folder in table.folders if folder not in existing],
            )
        return Snapshot(self.root, self.version, added, self.marks)

    def _places(self) -> set[tuple[str, str, str]]:
        return {
            (self.root.path, name, folder)
            for name in self
            for folder in self._folders(name)
        }


class Draft(Snapshot):
    """The uncommitted next version. It reads its own writes, which are invisible to others until commit."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.root,
            base.version + 1,
            base._tables,
            replace(base.marks, is_result=False),
        )
        self._base = base
        self._created: list[str] = []

    def replace(self, name: str, df: DataFrame, layout: TableLayout = PARQUET) -> None:
        """Overwrite the table with ``df``."""
        self._write(name, df, layout, kept=[])

    def append(self, name: str, df: DataFrame, layout: TableLayout = PARQUET) -> None:
        """Append ``df`` without modifying existing files."""
        self.replace_partitions(name, df, layout, partitions=())

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout,
        partitions: Collection[str],
        *,
        regroup: bool = True,
    ) -> None:
        """Drop the given partitions and append ``df``. Pass ``regroup=False`` to skip the shuffle before writing."""
        retained = [
            folder
            for folder in self._folders(name)
            if _parse_partition_label(folder) not in partitions
        ]
        self._write(name, df, layout, retained, regroup=regroup)

    def compact(
        self, min_loads: int, merge_functions: Mapping[str, MergeFunction] | None = None
    ) -> None:
        """Compact a partition's committed loads of one tier into one load of the next, once there are ``min_loads``.

        Tiered compaction keeps the file count low even in a partition that grows with every micro-batch, and rewrites
        each row only a logarithmic number of times. A table's entry in ``merge_functions`` may merge the compacted rows.
        """
        for name in self:
            uncommitted = set(self.added_since(self._base)._folders(name))
            committed = {
                f: (_parse_partition_label(f), _compaction_level(f))
                for f in self._folders(name)
                if f not in uncommitted
            }
            load_counts = Counter(committed.values())
            candidates = [
                folder
                for folder, group_key in committed.items()
                if load_counts[group_key] >= min_loads
            ]
            for tier in set(map(_compaction_level, candidates)):
                inputs = {
                    folder for folder in candidates if _compaction_level(folder) == tier
                }
                df = self._open(name, sorted(inputs))
                retained = [f for f in self._folders(name) if f not in inputs]
                df = (
                    merge_functions[name](df) if name in (merge_functions or {}) else df
                )
                self._write(name, df, self.layout(name), retained, tier=tier + 1)

    def _write(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout,
        kept: list[str],
        tier: int = 0,
        regroup: bool = True,
    ) -> None:
        schema = StructType.fromJson(self._tables[name].schema) if kept else df.schema
        if {f.simpleString() for f in schema} != {f.simpleString() for f in df.schema}:
            raise ValueError(
                f"Cannot add {df.schema.simpleString()} to {name}: {schema.simpleString()}"
            )
        load_id = f"load={uuid.uuid4()}.{tier}"
        self._created.append(f"{name}/{load_id}")
        partition_cols = [layout.partition_by] if layout.partition_by else []
        if partition_cols and layout.regroup and regroup:
            # Unlike repartition, rebalance splits a skewed date partition across multiple tasks.
            df = df.hint("rebalance", *partition_cols)
        if layout.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *layout.sort_by)
        writer = df.write.format(layout.format).options(
            **_FORMAT_OPTIONS[layout.format]
        )
        writer.partitionBy(partition_cols).save(f"{self.root.path}/{name}/{load_id}")
        added = (
            [
                f"{load_id}/{n}"
                for n in self.root.names_in(f"{name}/{load_id}")
                if "=" in n
            ]
            if partition_cols
            else [load_id]
        )
        self._tables[name] = _TableMetadata(
            asdict(layout), schema.jsonValue(), kept + added
        )

    def _commit(self) -> bool:
        manifest = asdict(self.marks) | {
            "tables": {name: asdict(table) for name, table in self._tables.items()}
        }
        pending_path = f"{_VERSIONS_DIR}/{uuid.uuid4()}.pending"
        self._created.append(pending_path)
        self.root.create_text(pending_path, json.dumps(manifest))
        if not self.root.rename_unless_taken(
            pending_path, _manifest_path(self.version)
        ):
            return False
        current_keys = self._places()
        base_keys = self._base._places()
        _own_folders.update(dict.fromkeys(current_keys - base_keys))
        _own_folders.update(
            {
                key: time.monotonic()
                for key in base_keys - current_keys
                if key in _own_folders
            }
        )
        return True

    def _abandon(self) -> None:
        for path in self._created:
            self.root.discard(path)


def _manifest_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"


class TableStore:
    """A root folder of tables that are committed together: a warehouse, a report or an export."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return list(range(1, self._newest_version() + 1))

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        latest, step = 0, 1
        while step:
            if self.root.has(_manifest_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, defaulting to the latest."""
        version = self._newest_version() if version is None else version
        if self.root.has(archive_dir := f"{_ARCHIVE_NAME}/{version}"):
            return self._version_in(
                Folder(self.spark, f"{self.root.path}/{archive_dir}"), version
            )
        return self._version_in(self.root, version)

    def _version_in(self, root: Folder, version: int) -> Snapshot:
        manifest = (
            json.loads(self.root.read_text(_manifest_path(version)))
            if version
            else {"tables": {}}
        )
        tables = {
            name: _TableMetadata(**table)
            for name, table in manifest.pop("tables").items()
        }
        return Snapshot(root, version, tables, VersionMetadata(**manifest))

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Commit the writes made in the ``with`` block, or roll them back if it raises."""
        txn = Draft(self.snapshot())
        try:
            yield txn
        except BaseException:
            txn._abandon()
            raise
        if not txn._commit():
            txn._abandon()
            raise ConcurrentWriteError(
                f"Version {txn.version} of {self.root.path} is already published"
            )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        layout: TableLayout | Mapping[str, TableLayout] = PARQUET,
    ) -> Snapshot:
        """Atomically overwrite the given tables. ``layout`` is either a shared layout or a mapping by table name."""
        layouts = (
            dict.fromkeys(tables, layout) if isinstance(layout, TableLayout) else layout
        )
        with self.transaction() as txn:
            txn.marks.last_id = None
            run_concurrently(
                self.spark,
                [
                    partial(txn.replace, name, df, layouts[name])
                    for name, df in tables.items()
                ],
            )
        return self.snapshot(txn.version)

    def publish_result(
        self, tables: Mapping[str, DataFrame], layout: TableLayout = PARQUET
    ) -> Snapshot:
        """Replace all tables under the root with ``tables``. Raise if it holds anything but a previous result."""
        with self.transaction() as txn:
            if txn._base.version and not txn._base.marks.is_result:
                raise ValueError(
                    f"{self.root.path} holds other tables; give each result a folder of its own"
                )
            txn._tables.clear()
            txn.marks.is_result = True
            run_concurrently(
                self.spark,
                [partial(txn.replace, name, df, layout) for name, df in tables.items()],
            )
        return self.snapshot(txn.version)

    def export(self, tables: Mapping[str, DataFrame], layout: TableLayout) -> Snapshot:
        """Run ``publish_result`` and archive old files, so a direct read of ``<root>/<table>`` sees only new ones.

        Previous exports are moved to ``<root>/_earlier/<version>`` and remain readable by version.
        """
        published = self.publish_result(tables, layout)
        # Scanning back to an already archived version also completes any archiving left by an interrupted run.
        for version in range(published.version - 1, 0, -1):
            archive_existed = self.root.has(f"{_ARCHIVE_NAME}/{version}")
            for load_dir in {
                f"{name}/{_parse_load_id(f)}"
                for _, name, f in self._version_in(self.root, version)._places()
            }:
                if self.root.has(load_dir) and not self.root.rename_unless_taken(
                    load_dir, f"{_ARCHIVE_NAME}/{version}/{load_dir}"
                ):
                    raise OSError(
                        f"Could not move the earlier export {self.root.path}/{load_dir} aside"
                    )
            if archive_existed and (
                version == 1 or self.root.has(f"{_ARCHIVE_NAME}/{version - 1}")
            ):
                break
        return published

    def free_replaced(self, grace_seconds: float = GRACE_SECONDS) -> None:
        """Delete this root's folders that this application wrote and superseded at least ``grace_seconds`` ago."""
        cutoff = time.monotonic() - grace_seconds
        tracked = {
            key: replaced_at
            for key, replaced_at in _own_folders.copy().items()
            if key[0] == self.root.path
        }
        expired = {
            key
            for key, replaced_at in tracked.items()
            if replaced_at is not None and replaced_at <= cutoff
        }
        loads_in_use = {
            (name, _parse_load_id(folder))
            for _, name, folder in tracked.keys() - expired
        }
        for root, name, folder in expired:
            self.root.discard(
                f"{name}/{folder if (name, _parse_load_id(folder)) in loads_in_use else _parse_load_id(folder)}"
            )
            del _own_folders[root, name, folder]

    def superseded_paths(self, keep_versions: int = 1) -> list[str]:
        """List existing folders used only by versions before the last ``keep_versions``, for retention cleanup."""
        if keep_versions < 1:
            raise ValueError("The newest version is always kept")

        def get_referenced_paths(versions: list[int]) -> set[str]:
            snapshots = map(self.snapshot, versions)
            return {
                path
                for snapshot in snapshots
                for name in snapshot
                for path in snapshot.paths(name)
            }

        versions = self.versions()
        superseded = get_referenced_paths(
            versions[:-keep_versions]
        ) - get_referenced_paths(versions[-keep_versions:])
        return sorted(
            path
            for path in superseded
            if self.root.has(path.removeprefix(f"{self.root.path}/"))
        )
