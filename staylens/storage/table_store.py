"""Incrementally written Parquet tables with atomic multi-table commits.

Incremental and streaming jobs keep their state here::

    root/data/<table>-<unique>/   immutable Parquet files
    root/commits/<version>.json   the data directories of every table, and the job's bookmarks

A commit writes new data directories and then one small commit file, so a crash at any point leaves
the previous version readable. It writes only new rows, not the whole table: increments are merged
on read with the table's ``fold``. A store supports one writer at a time.

An application deletes the directories it wrote once they are unreferenced by two consecutive
versions. Orphans from earlier applications are only listed, by :meth:`TableStore.unused_folders`.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylens.session import run_concurrently
from staylens.storage.filesystem import SharedPath, escape_glob, generate_unique_name

MERGE_FAN_IN = 8

# Data directories that this application wrote and has not yet deleted, keyed by store root.
_OWNED_FOLDERS: defaultdict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    ``fold`` merges rows from several increments into rows with the same schema, for example by
    keeping the latest per key or by summing counts. The result must not depend on how the rows are
    batched or ordered. Without a fold, the table is the plain union of its increments.

    ``divided_by`` names a non-null integer partition column. Each value gets a subdirectory, and
    these partitions (``divisions``) can be read or dropped individually.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    divided_by: str | None = None


Increments = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class Changes:
    """The contents of a commit: increments to ``add``, tables to ``replace``, ``bookmarks`` to set.

    Rows must already be merged as by the table's ``fold``. Bookmarks are small JSON values, such as
    processed offsets. ``drop`` specifies the partitions to drop from each table.
    """

    add: Increments
    replace: Mapping[Table, DataFrame] = field(default_factory=dict)
    bookmarks: Mapping[str, Any] = field(default_factory=dict)
    drop: Mapping[Table, Container[int]] = field(default_factory=dict)

    def with_bookmarks(self, **bookmarks: Any) -> "Changes":
        """Return a copy with the given bookmarks added or updated."""
        return Changes(
            self.add, self.replace, {**self.bookmarks, **bookmarks}, self.drop
        )


class TableStore:
    """Reads and writes the tables under ``root``, starting from their latest commit."""

    def __init__(
        self, spark: SparkSession, root: str, merge_fan_in: int = MERGE_FAN_IN
    ):
        if merge_fan_in < 2:
            raise ValueError("merge_fan_in must be at least 2")
        self.spark = spark
        self.root = root
        self._merge_fan_in = merge_fan_in
        self.version = self._latest_version()
        self._state = {"tables": {}, "bookmarks": {}}
        if self.version:
            self._state = json.loads(self._commit_file(self.version).read_text())

    def bookmark(self, name: str, default: Any = None) -> Any:
        """Return the bookmark's last committed value, or ``default`` if it was never set."""
        return self._state["bookmarks"].get(name, default)

    def has(self, table: Table) -> bool:
        """Return whether any commit has written to the table."""
        return table.name in self._state["tables"]

    def read(
        self,
        table: Table,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
        divisions: Container[int] | None = None,
    ) -> DataFrame:
        """Read the table's current rows, limited to the partitions in ``divisions`` if given.

        ``prefilter`` selects keys before the merge, so only their rows are shuffled.
        """
        parts = self._parts(table)
        if divisions is not None:
            parts = _prune_partitions(parts, lambda value: value in divisions)
        return self._combine(table, parts, prefilter)

    def read_last_change(self, table: Table) -> tuple[DataFrame, DataFrame]:
        """Return the table as it was before its latest increment, and that increment."""
        *earlier_parts, last_part = self._parts(table)
        increment = self._combine(table, [last_part])
        return (
            self._combine(table, earlier_parts) if earlier_parts else increment.limit(0)
        ), increment

    def commit(self, changes: Changes) -> None:
        """Commit the changes atomically."""
        writes = {}
        for write, tables in (
            (self._extend, changes.add),
            (self._start, changes.replace),
        ):
            writes |= {
                table.name: partial(write, table, df) for table, df in tables.items()
            }
        written = dict(zip(writes, run_concurrently(self.spark, *writes.values())))
        tables = {**self._state["tables"], **written}
        for table, dropped in changes.drop.items():
            parts = _prune_partitions(
                tables[table.name]["parts"], lambda value: value not in dropped
            )
            tables[table.name] = {**tables[table.name], "parts": parts}
        bookmarks = {**self._state["bookmarks"], **changes.bookmarks}
        commit_json = json.dumps({"tables": tables, "bookmarks": bookmarks})
        self._commit_file(self.version + 1).create_text(commit_json)
        previous_folders = self.folders_in_use()
        self.version += 1
        self._state = json.loads(commit_json)
        for folder in (
            _OWNED_FOLDERS[self.root] - previous_folders - self.folders_in_use()
        ):
            SharedPath(self.spark, folder).remove()
            _OWNED_FOLDERS[self.root].remove(folder)

    def folders_in_use(self) -> set[str]:
        """Return the data directories referenced by the current version."""
        tables = self._state["tables"].values()
        return {
            f"{self.root}/{part['folder']}"
            for entry in tables
            for part in entry["parts"]
        }

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories, which can be deleted while no job uses the store."""
        names = SharedPath(self.spark, f"{self.root}/data").names_inside()
        return sorted(
            {f"{self.root}/data/{name}" for name in names} - self.folders_in_use()
        )

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/commits/{version:012d}.json")

    def _latest_version(self) -> int:
        """Binary search the contiguous versions for the latest, to avoid listing a long history."""
        low, high = 0, 1
        while self._commit_file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._commit_file(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def _parts(self, table: Table) -> list[dict]:
        if not self.has(table):
            raise FileNotFoundError(f"{self.root} has no table {table.name} yet")
        return self._state["tables"][table.name]["parts"]

    def _combine(
        self,
        table: Table,
        parts: Sequence[dict],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table.name]["schema"])
        folders = [escape_glob(f"{self.root}/{part['folder']}") for part in parts]
        if table.divided_by:
            scans = [
                self.spark.read.schema(schema)
                .option("basePath", f"{self.root}/{part['folder']}")
                .parquet(
                    *(
                        f"{folder}/{table.divided_by}={value}"
                        for value in part["divisions"]
                    )
                )
                for folder, part in zip(folders, parts)
                if part["divisions"]
            ]
            df = reduce(
                DataFrame.union, scans or [self.spark.read.schema(schema).parquet()]
            )
        else:
            df = self.spark.read.schema(schema).parquet(*folders)
        transforms = filter(None, [prefilter, table.fold if len(parts) > 1 else None])
        return reduce(lambda acc, transform: transform(acc), transforms, df).select(
            schema.names
        )

    def _write_part(self, table: Table, df: DataFrame, level: int = 0) -> dict:
        part = {"folder": f"data/{generate_unique_name(table.name)}", "level": level}
        path = f"{self.root}/{part['folder']}"
        _OWNED_FOLDERS[self.root].add(path)
        if not table.divided_by:
            df.write.parquet(path)
            return part
        df.hint("rebalance", table.divided_by).write.parquet(
            path, partitionBy=table.divided_by
        )
        split_names = (
            name.partition("=") for name in SharedPath(self.spark, path).names_inside()
        )
        return part | {
            "divisions": [int(value) for _, sep, value in split_names if sep]
        }

    def _start(self, table: Table, df: DataFrame) -> dict:
        return {"schema": df.schema.jsonValue(), "parts": [self._write_part(table, df)]}

    def _extend(self, table: Table, df: DataFrame) -> dict:
        if not self.has(table):
            return self._start(table, df)
        parts = [*self._compacted(table), self._write_part(table, df)]
        return {**self._state["tables"][table.name], "parts": parts}

    def _compacted(self, table: Table) -> list[dict]:
        """Compact every ``merge_fan_in`` parts of one level into a single part of the next level.

        Over n commits, each row is rewritten O(log n) times and a reader opens O(log n) parts.
        """
        parts = self._parts(table)
        fan_in = self._merge_fan_in
        while len(parts) >= fan_in and parts[-fan_in]["level"] == parts[-1]["level"]:
            merged = self._combine(table, parts[-fan_in:])
            parts = [
                *parts[:-fan_in],
                self._write_part(table, merged, parts[-1]["level"] + 1),
            ]
        return parts


def _prune_partitions(
    parts: Sequence[dict], predicate: Callable[[int], bool]
) -> list[dict]:
    """Filter each part's partitions by ``predicate``, omitting parts with none left."""
    pruned = (
        {**part, "divisions": list(filter(predicate, part["divisions"]))}
        for part in parts
    )
    return [part for part in pruned if part["divisions"]]
