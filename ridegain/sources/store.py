"""Versioned tables with atomic replace and upsert.

Every write goes to a new numbered directory and is committed by adding an empty marker file. Nothing
is renamed, overwritten or deleted, so a table can be rewritten from its own rows, readers of the old
version are unaffected, and object stores work as well as HDFS. A table supports one writer at a time.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridegain.errors import MissingTableError
from ridegain.operators.joins import fits_broadcast, split_by_bloom_filter, union_all
from ridegain.session import run_concurrently
from ridegain.sources.files import Location
from ridegain.sources.scratch import HIGH_COMPRESSION_CODEC

VERSION_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<kind>whole|changes)(?:-(?P<label>.+))?"
)
COMMIT_MARKER = "_FINISHED"
# Change versions are merged into the last full snapshot on read; reaching this many triggers compaction.
MAX_CHANGE_VERSIONS = 16

CSV_OPTIONS = {
    "header": True,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Hadoop's local file system stores a checksum for each file and would treat a manual edit as corruption.
WITHOUT_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

SidecarTables = Mapping[str, DataFrame] | None


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table with a declared schema.

    Attributes:
        keys: Upsert key columns, compared with null-safe equality.
        order_by: Columns to sort by within each file.
        label: Recorded with every version, so that a run can identify its own writes.
        definition: Parameters used to build the table. A version built with different ones cannot be read.
        beside: Names and schemas of small sidecar tables that are written and committed with every version.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    order_by: Sequence[str] = ()
    label: str = ""
    definition: str = ""
    beside: Mapping[str, str] = field(default_factory=dict)

    def version(self) -> str | None:
        """Return the name of the latest committed version, if any."""
        return next(iter(self._live_versions()), None)

    def folder(self) -> str:
        """Return the directory of the latest committed version."""
        return f"{self.path}/{self.version()}"

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() is not None

    def has_own_version(self) -> bool:
        """Return whether the latest committed version was written with this label."""
        version = self.version()
        return (
            version is not None
            and VERSION_PATTERN.fullmatch(version)["label"] == self.label
        )

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need, for cleanup by a retention policy."""
        oldest_live = min(self._live_versions(), default="")
        old_versions = [name for name in self._all_versions() if name < oldest_live]
        return [f"{self.path}/{name}" for name in old_versions] + [
            self._beside_folder(name) for name in old_versions if self.beside
        ]

    def read(self) -> DataFrame:
        """Read the current rows, merging any changes into the last full snapshot."""
        *change_dfs, snapshot_df = self._read_versions()
        return (
            union_all(self._merged(snapshot_df, change_dfs))
            if change_dfs
            else snapshot_df
        )

    def read_beside(self, name: str) -> DataFrame:
        """Read a sidecar table of the latest committed version."""
        sidecar_dir = self._beside_folder(self._readable_versions()[0])
        return self.spark.read.schema(self.beside[name]).parquet(
            f"{sidecar_dir}/{name}"
        )

    def create_if_missing(self) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self.replace(
                self.spark.range(0).select(
                    *(F.lit(None).alias(name) for name in self._type().names)
                )
            )

    @contextmanager
    def replacing(
        self, rows: DataFrame, beside: SidecarTables = None
    ) -> Iterator[DataFrame]:
        """Write a full snapshot and yield it as read from storage. Commit only if the `with` block succeeds."""
        version_dir = self._write_version(self._gathered(rows), "whole", beside)
        yield self._read_folder(version_dir.path)
        (version_dir / COMMIT_MARKER).touch()

    def replace(self, rows: DataFrame, beside: SidecarTables = None) -> DataFrame:
        """Replace the table's contents and return the new rows as read from storage."""
        with self.replacing(rows, beside) as written_df:
            return written_df

    def upsert(
        self, rows: DataFrame, beside: SidecarTables = None, *, compact: bool = False
    ) -> None:
        """Upsert rows by key. The input must have one row per key.

        Only the input rows are written, unless `compact` is set to merge them into a full snapshot in the same write.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        if compact and self.exists():
            self._fold(
                [_cast_to_schema(rows, self.schema), *self._read_versions()], beside
            )
            return
        (
            self._write_version(
                self._gathered(rows), "changes" if self.exists() else "whole", beside
            )
            / COMMIT_MARKER
        ).touch()
        if len(self._live_versions()) > MAX_CHANGE_VERSIONS:
            self.compact()

    def compact(self) -> None:
        """Compact any change versions into a new full snapshot."""
        if len(self._live_versions()) != 1:
            self._fold(
                self._read_versions(),
                {name: self.read_beside(name) for name in self.beside},
            )

    def publish(self, name: str) -> None:
        """Compact the table and register its files in place as an external catalog table, replacing any previous one.

        Raises:
            ValueError: If the name refers to a view, or to a managed table whose files would be deleted on drop.
        """
        catalog = self.spark.catalog
        quoted_name = ".".join(map(_quote_identifier, name.split(".")))
        if (
            catalog.tableExists(quoted_name)
            and (table_type := catalog.getTable(quoted_name).tableType) != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} is of the type {table_type}; only an external table is replaced"
            )
        self.compact()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        escaped_path = (
            Location(self.spark, self.folder())
            .absolute()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {quoted_name}")
        self.spark.sql(
            f"CREATE TABLE {quoted_name} ({self.schema}) USING parquet {partition_clause} LOCATION '{escaped_path}'"
        )
        if self.partition_by:
            catalog.recoverPartitions(quoted_name)

    def _type(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _all_versions(self) -> list[str]:
        return [
            name
            for name in Location(self.spark, self.path).names()
            if VERSION_PATTERN.fullmatch(name)
        ]

    def _live_versions(self) -> list[str]:
        """List committed versions, newest first, up to and including the last full snapshot."""
        live_versions = []
        for name in reversed(self._all_versions()):
            if Location(self.spark, f"{self.path}/{name}/{COMMIT_MARKER}").exists():
                live_versions.append(name)
                if VERSION_PATTERN.fullmatch(name)["kind"] == "whole":
                    break
        return live_versions

    def _readable_versions(self) -> list[str]:
        versions = self._live_versions()
        if not versions:
            raise MissingTableError(f"no finished table in {self.path}")
        if (
            self.definition
            and not self._definition_file(f"{self.path}/{versions[-1]}").exists()
        ):
            raise MissingTableError(
                f"{self.path} was not built for {self.definition}; build it again"
            )
        return versions

    def _read_versions(self) -> list[DataFrame]:
        return [
            self._read_folder(f"{self.path}/{name}")
            for name in self._readable_versions()
        ]

    def _fold(self, version_dfs: Sequence[DataFrame], beside: SidecarTables) -> None:
        """Compact versions, given newest first, into a full snapshot.

        Unchanged rows are already partitioned, so they are rewritten without a shuffle. This adds files to
        the changed partitions, so all rows are rebalanced once every `MAX_CHANGE_VERSIONS` versions.
        """
        *change_dfs, snapshot_df = version_dfs
        unchanged_df, merged_df = self._merged(snapshot_df, change_dfs)
        if (
            _parse_version_number(self._live_versions()[-1]) // MAX_CHANGE_VERSIONS
            == self._next_number() // MAX_CHANGE_VERSIONS
        ):
            compacted_df = unchanged_df.unionByName(self._gathered(merged_df))
        else:
            compacted_df = self._gathered(unchanged_df.unionByName(merged_df))
        (self._write_version(compacted_df, "whole", beside) / COMMIT_MARKER).touch()

    def _next_number(self) -> int:
        started_versions = self._all_versions() + (
            Location(self.spark, self._beside_folder("")).names() if self.beside else []
        )
        return 1 + max(map(_parse_version_number, started_versions), default=0)

    def _write_version(
        self, rows: DataFrame, kind: str, beside: SidecarTables
    ) -> Location:
        version = "-".join(
            filter(None, [f"{self._next_number():08d}", kind, self.label])
        )
        version_dir = Location(self.spark, self.path) / version
        writes = [
            partial(
                self._write_folder, _cast_to_schema(rows, self.schema), version_dir.path
            )
        ]
        for name, schema in self.beside.items():
            writer = _cast_to_schema(beside[name], schema).write.option(
                "compression", HIGH_COMPRESSION_CODEC
            )
            writes.append(
                partial(writer.parquet, f"{self._beside_folder(version)}/{name}")
            )
        run_concurrently(self.spark, *writes)
        if self.definition:
            self._definition_file(version_dir.path).touch()
        return version_dir

    def _beside_folder(self, version: str) -> str:
        return f"{self.path}/beside/{version}"

    def _definition_file(self, version_dir: str) -> Location:
        return Location(self.spark, f"{version_dir}/_FOR_{self.definition}")

    def _merged(
        self, snapshot_df: DataFrame, change_dfs: Sequence[DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Merge changes, given newest first, into a snapshot. Return (unshuffled snapshot rows, remaining rows)."""

        def get_latest_records(df: DataFrame) -> DataFrame:
            latest_row = F.min_by(F.struct(*snapshot_df.columns), "_age")
            return df.groupBy(*self.keys).agg(latest_row.alias("_row")).select("_row.*")

        changes_df = union_all(
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(change_dfs)
        )
        keys_df = changes_df.select(*self.keys)
        changed_keys_df = keys_df.toDF(
            *(f"_changed_{key}" for key in self.keys)
        ).withColumn("_changed", F.lit(True))
        join_condition = reduce(
            and_, (F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in self.keys)
        )
        if fits_broadcast(keys_df):
            return snapshot_df.join(
                F.broadcast(changed_keys_df), join_condition, "left_anti"
            ), get_latest_records(changes_df)
        candidates_df, unchanged_df = split_by_bloom_filter(snapshot_df, keys_df)
        unmatched_df = (
            candidates_df.join(changed_keys_df, join_condition, "left")
            .filter(F.isnull("_changed"))
            .select(*snapshot_df.columns)
        )
        duplicate_keys_df = (
            keys_df.groupBy(*self.keys)
            .agg(F.count("*").alias("_rows"))
            .filter("_rows > 1")
            .drop("_rows")
        )
        possible_duplicates_df, unique_df = split_by_bloom_filter(
            changes_df, duplicate_keys_df
        )
        return unchanged_df, union_all(
            [
                unmatched_df,
                get_latest_records(possible_duplicates_df),
                unique_df.drop("_age"),
            ]
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        # Rebalancing limits the file count per partition and splits partitions that are too large for one task.
        return (
            _cast_to_schema(rows, self.schema).hint("rebalance", *self.partition_by)
            if self.partition_by
            else rows
        )

    def _write_folder(self, rows: DataFrame, version_dir: str) -> None:
        if self.order_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.order_by)
        rows.write.partitionBy(*self.partition_by).parquet(
            version_dir, compression=HIGH_COMPRESSION_CODEC
        )

    def _read_folder(self, version_dir: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(version_dir)
            .select(*self._type().names)
        )


class CsvTable(StoredTable):
    """A manually editable table with a few rows per week, stored as one sorted CSV file with a header.

    Strings round-trip exactly, including whitespace, and empty strings stay distinct from null.
    """

    def append_distinct(self, rows: DataFrame) -> DataFrame:
        """Append rows and drop exact duplicates by rewriting the table, creating it first if needed."""
        self.create_if_missing()
        existing_df = self.read()
        return self.replace(
            existing_df.unionByName(rows.select(*existing_df.columns)).distinct()
        )

    def _write_folder(self, rows: DataFrame, version_dir: str) -> None:
        rows.repartition(1).sortWithinPartitions(
            *self.order_by, *rows.columns
        ).write.csv(version_dir, **CSV_OPTIONS)

    def _read_folder(self, version_dir: str) -> DataFrame:
        return read_csv(self.spark, version_dir, self.schema)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a small CSV, failing on malformed rows or a header that does not match the schema."""
    # The reader parses both unquoted empty fields and `nullValue` as null, so use a sentinel that matches no data.
    reader = spark.read.options(
        nullValue=uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        **WITHOUT_LOCAL_CHECKSUMS,
    )
    return reader.csv(path, schema, mode="FAILFAST", **CSV_OPTIONS)


def _cast_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema)
    return rows.selectExpr(
        *(
            f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
            for column in columns
        )
    )


def _parse_version_number(version: str) -> int:
    return int(VERSION_PATTERN.fullmatch(version)["number"])


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
