"""A Parquet table store with atomic multi-table commits.

Every write goes to a new subfolder. A job commits by adding a small versioned manifest to
`_commits` that lists each table's current subfolders, along with the job's progress. Readers use
the latest manifest, so an interrupted job leaves the previous snapshot intact and a rerun replaces
it without duplicating rows. Nothing is overwritten or deleted; `unused_folders` lists what a
retention job can remove. A store supports only one writer at a time.
"""

import copy
import itertools
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallycast.runtime import new_output_path, run_concurrently
from tallycast.sources.files import HadoopFileSystem

_MONTH_PARTITION_COLUMN = "stored_month"
FOLDERS_PER_FOLD = 8


class _SnapshotReader:
    """Reader for the tables in a committed or pending snapshot."""

    def __init__(self, spark: SparkSession, root: str, state: dict):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._state = state

    @property
    def table_names(self) -> list[str]:
        return sorted(self._state["tables"])

    @property
    def notes(self) -> dict[str, Any]:
        """Small JSON metadata committed with the tables, such as a model or load progress."""
        return self._state["notes"]

    def read(self, name: str, months: Collection[str] | None = None) -> DataFrame:
        """Read a table. If it is partitioned, `months` (such as '2023-01') prunes partitions."""
        folders = self._state["tables"][name]["folders"]
        return self._read(
            name,
            [
                f
                for f in folders
                if months is None or _parse_partition_month(f) in months
            ],
        )

    def _read(self, name: str, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._state["tables"][name]["schema"])
        )
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders))


class TableStore(_SnapshotReader):
    """The tables under `root`, as of the latest commit when the store was opened or updated."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {"version": 0, "tables": {}, "notes": {}})
        if commits := self._files.names_in(f"{self.root}/_commits"):
            self._state = self._files.read_json(f"{self.root}/_commits/{commits[-1]}")

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Stage changes and commit them atomically if the block exits without an error."""
        update = Update(self)
        yield update
        state = {**update._state, "version": self._state["version"] + 1}
        self._files.create_json(
            f"{self.root}/_commits/{state['version']:012d}.json", state
        )
        self._state = state

    def publish(self, **tables: DataFrame) -> None:
        """Replace the given tables in a single commit."""
        with self.update() as update:
            update.replace_all(**tables)

    def unused_folders(self) -> list[str]:
        """List folders from earlier or uncommitted updates that no table currently references.

        Call this only when no job is writing, as an in-progress update's folders also look unused.
        """
        referenced = {
            folder
            for table in self._state["tables"].values()
            for folder in table["folders"]
        }
        parents = {folder.rpartition("/")[0] for folder in referenced} | set(
            self.table_names
        )
        candidates = (
            f"{parent}/{name}"
            for parent in sorted(parents)
            for name in self._files.names_in(f"{self.root}/{parent}")
        )
        retained = referenced | parents
        return [
            f"{self.root}/{folder}" for folder in candidates if folder not in retained
        ]


class Update(_SnapshotReader):
    """A pending transaction on a store. Reads include its uncommitted changes."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root, copy.deepcopy(store._state))
        self.changed: set[str] = set()

    def replace(
        self, name: str, df: DataFrame, by_month_of: str | None = None
    ) -> DataFrame:
        """Replace a table's contents with `df` and return the table read back from storage.

        If `by_month_of` is set, the table is partitioned by the month of that date column.
        """
        self._set(name, df, self._write(name, df, by_month_of))
        return self.read(name)

    def replace_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        writes = (partial(self.replace, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append(self, name: str, df: DataFrame, by_month_of: str | None = None) -> None:
        """Append rows in a new folder and compact the table as needed.

        Eight folders of one generation are compacted into one of the next, so after n appends a
        partition has about log n folders, and each row has been rewritten about log n times.
        """
        self._set(name, df, self._folders(name) + self._write(name, df, by_month_of))
        for generation in itertools.count():
            partitions = defaultdict(list)
            for folder in self._folders(name):
                if folder.startswith(f"{name}/{generation}-"):
                    partitions[by_month_of and _parse_partition_month(folder)].append(
                        folder
                    )
            to_compact = {
                f
                for group in partitions.values()
                if len(group) >= FOLDERS_PER_FOLD
                for f in group
            }
            if not to_compact:
                return
            compacted = self._write(
                name, self._read(name, to_compact), by_month_of, generation + 1
            )
            self._set(
                name,
                df,
                [f for f in self._folders(name) if f not in to_compact] + compacted,
            )

    def replace_months(
        self, name: str, df: DataFrame, by_month_of: str, months: Collection[str]
    ) -> None:
        """Replace the given month partitions with `df`, leaving other partitions unchanged."""
        unchanged = [
            folder
            for folder in self._folders(name)
            if _parse_partition_month(folder) not in months
        ]
        self._set(name, df, unchanged + self._write(name, df, by_month_of))

    def clear(self, name: str) -> None:
        """Truncate a table, keeping its schema."""
        self._set(name, self.read(name), [])

    def merge(
        self,
        name: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        by_month_of: str | None = None,
    ) -> None:
        """Upsert `changes`, using `merge_fn` to reduce existing and new rows to one row per key.

        With `by_month_of`, which must be part of the key, only the affected month partitions are
        read and rewritten. `changes` is then evaluated twice, so it should be cheap or cached.
        """
        months = collect_distinct_months(changes, by_month_of) if by_month_of else None
        if name in self.table_names:
            changes = self.read(name, months).unionByName(changes)
        if by_month_of:
            self.replace_months(name, merge_fn(changes), by_month_of, months)
        else:
            self.replace(name, merge_fn(changes))

    def _folders(self, name: str) -> list[str]:
        return self._state["tables"].get(name, {}).get("folders", [])

    def _set(self, name: str, df: DataFrame, folders: list[str]) -> None:
        self._state["tables"][name] = {
            "schema": df.schema.jsonValue(),
            "folders": folders,
        }
        self.changed.add(name)

    def _write(
        self, name: str, df: DataFrame, by_month_of: str | None, generation: int = 0
    ) -> list[str]:
        folder = f"{name}/{generation}-{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if by_month_of is None:
            df.write.parquet(path)
            return [folder]
        # Rebalance to avoid small files while still splitting large month partitions.
        df = df.withColumn(_MONTH_PARTITION_COLUMN, _month_label(by_month_of))
        df.hint("rebalance", _MONTH_PARTITION_COLUMN).write.partitionBy(
            _MONTH_PARTITION_COLUMN
        ).parquet(path)
        return [f"{folder}/{partition}" for partition in self._files.names_in(path)]


def open_store(spark: SparkSession, output: str | None, purpose: str) -> TableStore:
    """Open the store at `output`, defaulting to a new one in the cluster's shared folder."""
    return TableStore(spark, output or new_output_path(spark, purpose))


def collect_distinct_months(df: DataFrame, date_col: str) -> set[str]:
    """Return the distinct months in `date_col`, formatted like '2023-01'.

    There is at most one row per calendar month, so the result is safe to collect.
    """
    return {row[0] for row in df.select(_month_label(date_col)).distinct().collect()}


def _month_label(date_col: str) -> Column:
    return F.date_format(F.trunc(date_col, "month"), "yyyy-MM")


def _parse_partition_month(folder: str) -> str:
    return folder.rpartition(f"{_MONTH_PARTITION_COLUMN}=")[2]
