"""A file-based table store with atomic multi-table commits.

Spark commits one table at a time, but statuses, objects, documents and links must stay consistent
with each other. So every write goes to a new folder under ``data/``, and a small versioned manifest
under ``_manifests/`` then lists the folders that make up each table. Readers use the latest manifest
and never see uncommitted writes. Nothing is overwritten or deleted: replaced folders are retained
for readers that still use them, and `Store.unused_folders` lists them for a retention job.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wellfield.model import BIGINT, BOOLEAN
from wellfield.operators.frames import run_concurrently
from wellfield.sources.folder import HadoopFolder
from wellfield.sources.scratch import new_scratch_folder

MANIFESTS, DATA = "_manifests", "data"

# When an incrementally written table reaches this many folders, its small ones are compacted.
MAX_FOLDERS = 64


@dataclass
class TableFiles:
    """A manifest entry. ``changes`` hold upserts and deletes that override ``folders`` by key."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    merges: int = 0

    def change_schema(self) -> StructType:
        return (
            StructType.fromJson(self.schema)
            .add("_version", BIGINT)
            .add("_deleted", BOOLEAN)
        )


class Snapshot(Mapping[str, DataFrame]):
    """The tables of a store at one version, with the commit metadata in ``notes``."""

    def __init__(
        self, store: Store, version: int, files: dict[str, TableFiles], notes: dict
    ):
        self.store = store
        self.version = version
        self.files = files
        self.notes = notes

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __getitem__(self, name: str) -> DataFrame:
        table = self.files[name]
        base_df = self._scan(table, StructType.fromJson(table.schema), table.folders)
        if not table.changes:
            return base_df
        changes_df = self._scan(table, table.change_schema(), table.changes)
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY _version DESC)"
        upserts_df = (
            changes_df.withColumn("_recency", expr(rank_sql))
            .filter("_recency = 1 AND NOT _deleted")
            .select(base_df.columns)
        )
        if not table.folders:
            return upserts_df
        unchanged_df = base_df.join(
            changes_df.select(table.key), table.key, "left_anti"
        )
        return upserts_df.unionByName(unchanged_df)

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, for tools outside Spark."""
        return [
            self.store.folder / f"{DATA}/{folder}"
            for folder in self.files[name].folders
        ]

    def _scan(
        self, table: TableFiles, schema: StructType, folders: list[str]
    ) -> DataFrame:
        reader = self.store.spark.read.format(table.file_format).options(
            **table.options
        )
        paths = [self.store.folder / f"{DATA}/{folder}" for folder in folders]
        return reader.schema(schema).load(paths)


class Transaction(Snapshot):
    """The next version of a store. It reads its own writes; others see them after `commit`.

    Every write method returns the number of rows written.
    """

    def clear(self, name: str, schema: StructType) -> None:
        """Create or replace ``name`` as an empty table."""
        self.files[name] = TableFiles(schema.jsonValue())

    def create(self, name: str, schema: StructType) -> None:
        """Create ``name`` as an empty table if it does not exist."""
        if name not in self:
            self.clear(name, schema)

    def drop_column(self, name: str, column: str) -> None:
        """Drop ``column`` from a table's schema without rewriting its files."""
        self.files[name].schema = self[name].drop(column).schema.jsonValue()

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> int:
        """Overwrite table ``name`` with ``df``."""
        table = TableFiles(df.schema.jsonValue(), file_format=file_format)
        table.options.update(options or {})
        folder, row_count = self._write(name, table, df, partition_by)
        table.folders.append(folder)
        self.files[name] = table
        return row_count

    def replace_all(self, tables: Mapping[str, DataFrame], **layout) -> dict[str, int]:
        """Run `replace` for several tables concurrently."""
        return run_concurrently(
            {
                name: partial(self.replace, name, df, **layout)
                for name, df in tables.items()
            }
        )

    def append(self, name: str, df: DataFrame) -> int:
        """Append ``df`` to table ``name``, creating the table if needed."""
        table = self._growing(name, df.schema)
        folder, row_count = self._write(name, table, df)
        table.folders.append(folder)
        return row_count

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Run `append` for several tables concurrently."""
        return run_concurrently(
            {name: partial(self.append, name, df) for name, df in tables.items()}
        )

    def merge(
        self, name: str, df: DataFrame, key: Iterable[str], delete: str = "false"
    ) -> int:
        """Upsert ``df`` by its non-null ``key``, deleting rows that match the ``delete`` predicate.

        Only the changes are written, so the cost does not depend on the size of the table.
        Keys must be unique within ``df``.
        """
        table = self._growing(name, df.schema)
        table.key, table.merges = list(key), max(table.merges, len(table.changes)) + 1
        changes_df = df.selectExpr(
            *StructType.fromJson(table.schema).names,
            f"{table.merges}L AS _version",
            f"{delete} AS _deleted",
        )
        folder, row_count = self._write(name, table, changes_df)
        table.changes.append(folder)
        return row_count

    def commit(self) -> None:
        """Publish all writes atomically. Fails if another writer has committed in the meantime."""
        tables = {name: asdict(table) for name, table in sorted(self.files.items())}
        manifest = json.dumps({"tables": tables, "notes": self.notes})
        self.store.folder.create_text(_manifest_name(self.version), manifest)

    def _growing(self, name: str, schema: StructType) -> TableFiles:
        self.create(name, schema)
        table = self.files[name]
        self._merge_small(name, table.folders, StructType.fromJson(table.schema))
        self._merge_small(name, table.changes, table.change_schema())
        return table

    def _merge_small(self, name: str, folders: list[str], schema: StructType) -> None:
        """Compact the smaller half of ``folders`` into one when there are too many.

        Skipping the larger folders means that old rows are rarely read again.
        """
        if len(folders) >= MAX_FOLDERS - 1:
            table = self.files[name]
            small_folders = sorted(folders, key=lambda f: table.sizes.get(f, 0))[
                : MAX_FOLDERS // 2
            ]
            compacted_folder, _ = self._write(
                name, table, self._scan(table, schema, small_folders)
            )
            folders[:] = [
                *(folder for folder in folders if folder not in small_folders),
                compacted_folder,
            ]
            table.sizes = {
                folder: n
                for folder, n in table.sizes.items()
                if folder not in small_folders
            }

    def _write(
        self,
        name: str,
        table: TableFiles,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> tuple[str, int]:
        folder = f"{name}-v{self.version}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        writer = df.observe(observation, expr("count(*) AS written")).write
        writer.options(**table.options).save(
            self.store.folder / f"{DATA}/{folder}",
            format=table.file_format,
            partitionBy=list(partition_by) or None,
        )
        table.sizes[folder] = observation.get["written"]
        return folder, table.sizes[folder]


class Store:
    """A versioned table store at ``location``, which defaults to a new shared scratch folder."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.folder = HadoopFolder(spark, location or new_scratch_folder(spark))

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        # Versions are consecutive, so binary search finds the latest without listing manifests.
        low, high = 0, 1
        while self.folder.exists(_manifest_name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            if self.folder.exists(_manifest_name(middle)):
                low = middle
            else:
                high = middle
        return low

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version = self.version()
        if not version:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.folder.read_text(_manifest_name(version)))
        files = {
            name: TableFiles(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self, version, files, manifest["notes"])

    def begin(self) -> Transaction:
        """Begin a transaction from the latest committed snapshot."""
        snapshot = self.snapshot()
        return Transaction(self, snapshot.version + 1, snapshot.files, snapshot.notes)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction that commits on success and is discarded if the block raises."""
        txn = self.begin()
        yield txn
        txn.commit()

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest commit: replaced tables and aborted writes.

        The result also includes the folders of any transaction that has not yet committed.
        """
        tables = self.snapshot().files.values()
        used = {folder for table in tables for folder in table.folders + table.changes}
        unused = [name for name in self.folder.names(DATA) if name not in used]
        return [self.folder / f"{DATA}/{name}" for name in unused]


def _manifest_name(version: int) -> str:
    return f"{MANIFESTS}/{version:010d}.json"


def replace_tables(
    spark: SparkSession, target: str | None, tables: Mapping[str, DataFrame], **layout
) -> Snapshot:
    """Overwrite ``tables`` in the store at ``target`` in one commit, leaving others unchanged."""
    with Store(spark, target).transaction() as txn:
        txn.replace_all(tables, **layout)
    return txn
