"""Copy-on-write merges into a plain Parquet table, rewriting only files with a changed key."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from pitlake.sources.journal import Journal
from pitlake.sources.keyed_batch import KeyedBatch
from pitlake.sources.locations import (
    child,
    exists,
    read_control_file,
    replace_file,
    write_control_file,
)
from pitlake.sources.parquet import read_parquet, overwrite_table

MergeFunction = Callable[[Column, Column], Column]
ROWS_PER_FILE = 250_000
_NO_FILE = "none"


def take_new(new: Column, old: Column) -> Column:
    """Replace the existing row with the incoming row. This is the default merge function."""
    return new


class ChangeSet(NamedTuple):
    """The ``old`` and ``new`` row for each changed key, with the affected files and partitions.

    ``old`` is null for inserts. ``last_file`` is the entry in ``files`` with the highest changed
    key, and ``partitions`` lists the partition values of both the old and the new rows.
    """

    rows: DataFrame
    files: list[str]
    last_file: str
    partitions: list[list[int]]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table in ``folder``, with ``keys`` as its primary key.

    Files are sorted by the first key and may be partitioned by integer columns. Each new file
    version is written once, to ``journal``, and then renamed into place. ``after_merge`` receives
    the affected partitions and, like the renames, is replayed during crash recovery.
    """

    spark: SparkSession
    folder: str
    journal: str
    keys: list[str]
    partition_by: tuple[str, ...] = ()
    after_merge: Callable[[list[list[int]]], None] | None = None
    rows_per_file: int = ROWS_PER_FILE

    def create(self, df: DataFrame) -> None:
        """Create or replace the table with the contents of ``df``."""
        self._journal.recover()
        write_control_file(
            self.spark, child(self.journal, "schema.json"), df.schema.json()
        )
        self._write(df, self.folder, self.partition_by)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self._schema, self.folder).select(
            *self._schema.names
        )

    def merge(
        self, updates: DataFrame, merge_fn: MergeFunction = take_new
    ) -> ChangeSet:
        """Merge ``updates`` into the table by running ``compare`` and then ``commit``."""
        changes = self.compare(updates, merge_fn)
        self.commit(changes)
        return changes

    def compare(
        self, updates: DataFrame, merge_fn: MergeFunction = take_new
    ) -> ChangeSet:
        """Compute the change set for ``updates``, which must have one row per key.

        An existing row becomes ``merge_fn(new, old)``, with both rows passed as structs. A
        resulting row with a null in any partition column deletes its key.
        """
        self._journal.recover()
        updates = updates.select(*self._schema.names)
        row = struct(*self._schema.names)
        batch = KeyedBatch.stored(updates, self.keys[0], child(self.journal, "batch"))
        existing = batch.matches(self._located(self.folder))
        new = col("new")
        old = col("old")
        observation = Observation()
        merged_row = when(old.isNull(), new).otherwise(merge_fn(new, old))
        file_path = concat(self._partition(old), "replaces")
        last_file = max_by(file_path, old[self.keys[0]])
        new_partitions, old_partitions = (
            collect_set(self._partition(version)) for version in (new, old)
        )
        changed_rows = overwrite_table(
            batch.rows.select(*self.keys, row.alias("new"))
            .join(
                existing.select(*self.keys, row.alias("old"), "replaces"),
                self.keys,
                "left",
            )
            .withColumn(
                "new", when(self._partition(merged_row).isNotNull(), merged_row)
            )
            .where(~new.eqNullSafe(old))
            .observe(
                observation,
                collect_set(file_path).alias("files"),
                coalesce(last_file, lit(_NO_FILE)).alias("last_file"),
                array_union(new_partitions, old_partitions).alias("partitions"),
            ),
            child(self.journal, "changes"),
        )
        partitions = (
            [*map(int, re.findall("=(.*?)/", path))]
            for path in observation.get["partitions"]
        )
        return ChangeSet(
            changed_rows,
            observation.get["files"],
            observation.get["last_file"],
            sorted(partitions),
        )

    def commit(self, changes: ChangeSet) -> None:
        """Apply the latest ``compare`` result. A row stays in its file unless it changes partition.

        Rows added to the partition of ``last_file`` go into that file, which is being rewritten
        anyway, to avoid accumulating small files.
        """
        if not changes.partitions:
            return
        partition = self._partition(col("new"))
        last_file_name = changes.last_file.split("/")[-1]
        target_file = (
            when(partition == self._partition(col("old")), col("replaces"))
            .when(lit(changes.last_file).startswith(partition), last_file_name)
            .otherwise(_NO_FILE)
        )
        rows = changes.rows.where("new IS NOT NULL").select(
            "new.*", target_file.alias("replaces")
        )
        if changes.files:
            existing = self._located(
                *(child(self.folder, file) for file in changes.files)
            )
            rows = rows.unionByName(existing.join(changes.rows, self.keys, "anti"))
        self._write(rows, self._journal.rows, (*self.partition_by, "replaces"))
        self._journal.commit(
            sources=self._sources(changes.files), partitions=changes.partitions
        )

    def _sources(self, affected_files: list[str]) -> dict[str, str]:
        """Map each table file being replaced or added to its staged file in the journal."""
        sources = {}
        for uri in read_parquet(
            self.spark, self._schema, self._journal.rows
        ).inputFiles():
            *partition_dirs, replaces_dir, file_name = uri.split("/")[
                -len(self.partition_by) - 2 :
            ]
            target = "/".join([*partition_dirs, replaces_dir.removeprefix("replaces=")])
            if target.endswith(_NO_FILE) or target in sources:
                target = "/".join([*partition_dirs, f"part-{uuid4()}.parquet"])
            sources[target] = child(
                self._journal.rows, *partition_dirs, replaces_dir, file_name
            )
        for index, emptied_file in enumerate(set(affected_files).difference(sources)):
            empty_df = self.read().drop(*self.partition_by).limit(0)
            (uri,) = overwrite_table(
                empty_df, child(self._journal.rows, f"empty-{index}")
            ).inputFiles()
            sources[emptied_file] = child(self._journal.rows, *uri.split("/")[-2:])
        return sources

    def _publish(self, sources: dict[str, str], partitions: list[list[int]]) -> None:
        for target, source in sources.items():
            if exists(self.spark, source):
                replace_file(self.spark, source, child(self.folder, target))
        if self.after_merge:
            self.after_merge(partitions)

    def _write(self, df: DataFrame, folder: str, partition_by: tuple[str, ...]) -> None:
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        else:
            df = df.repartitionByRange(*self.keys)
        writer = df.sortWithinPartitions(*partition_by, *self.keys).write
        writer.options(
            maxRecordsPerFile=self.rows_per_file, partitionOverwriteMode="static"
        )
        writer.parquet(folder, "overwrite", list(partition_by))

    def _located(self, *paths: str) -> DataFrame:
        """Read rows with their source file name in ``replaces``, to track which file to rewrite."""
        reader = self.spark.read.schema(self._schema).option("basePath", self.folder)
        return reader.parquet(*paths).withColumn("replaces", col("_metadata.file_name"))

    def _partition(self, row: Column) -> Column:
        """Return the row's relative partition path, with a trailing slash.

        The path is empty for unpartitioned tables, and null if the row or a partition value is null.
        """
        segments = (
            concat(lit(f"{name}="), row[name], lit("/")) for name in self.partition_by
        )
        return when(row.isNotNull(), concat(lit(""), *segments))

    @cached_property
    def _schema(self) -> StructType:
        schema_json = read_control_file(self.spark, child(self.journal, "schema.json"))
        if not schema_json:
            raise FileNotFoundError(f"the table {self.folder} has not been created")
        return StructType.fromJson(json.loads(schema_json))

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.journal, self._publish)
