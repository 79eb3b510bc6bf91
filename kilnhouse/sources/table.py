"""Versioned Parquet tables that can be safely overwritten while they are being read.

Spark cannot overwrite a directory it is reading from, and a failed overwrite leaves a partial table.
Each write therefore goes to its own directory and becomes visible only once a small version
manifest references it:

    <table>/write=<write id>/<partition column>=<value>/part-*.parquet
    <table>/_versions/0000000007.json

A version may reference partitions from earlier writes, so a job rewrites only the affected
partitions. Writes never delete data: a DataFrame keeps reading the snapshot it was opened on, even
if Spark recomputes it after losing an executor. A table supports only one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnhouse import schemas
from kilnhouse.session import HIGH_COMPRESSION_CODEC
from kilnhouse.sources.folder import Folder
from kilnhouse.sources.parquet import check_schema, create_empty_df

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A table snapshot, with the ID of the write that produced it and its data directories."""

    number: int = 0
    write: str = ""
    folders: tuple[str, ...] = ()

    def followed_by(
        self, write_id: str, new_folders: list[str], replaced: Collection[str] | None
    ) -> "Version":
        """Return the next version, with `new_folders` superseding the `replaced` partitions (all if None)."""
        if replaced is None:
            return Version(self.number + 1, write_id, tuple(new_folders))
        if unexpected_partitions := set(
            map(_parse_partition_value, new_folders)
        ).difference(replaced):
            raise ValueError(
                f"rows fall outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        retained_folders = (
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in replaced
        )
        return Version(self.number + 1, write_id, (*retained_folders, *new_folders))


class Table:
    """A versioned Parquet table with a declared schema.

    `partition_by` names the string column used to read and overwrite individual partitions. If the
    data lacks that column, `partition_value` derives it. `audit` declares extra columns that record
    how a write affected each row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        audit: StructType | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.partition_value = partition_value
        self.audit = audit or StructType()
        self._versions = Folder(spark, f"{path}/_versions")
        self._newest = Version()
        self._own_writes: set[str] = set()
        self._last_scan: dict[tuple[str, ...], DataFrame] = {}

    def version(self) -> Version:
        """Return the latest published version, or version 0 if there is none."""
        number = self._newest.number
        if not number:
            published_versions = (
                name.removesuffix(".json")
                for name in self._versions.names()
                if name.endswith(".json")
            )
            number = max(map(int, published_versions), default=0)
        while self._versions.holds(_version_filename(number + 1)):
            number += 1
        if number > self._newest.number:
            manifest = json.loads(self._versions.read_text(_version_filename(number)))
            check_schema(
                StructType.fromJson(manifest["schema"]), self.schema, self.path
            )
            self._newest = Version(
                number, manifest["write"], tuple(manifest["folders"])
            )
        return self._newest

    def exists(self) -> bool:
        return self.version().number > 0

    def partitions(self) -> list[str]:
        """Return the sorted partition values of the latest version."""
        return sorted(map(_parse_partition_value, self.version().folders))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally pruned to the given partitions."""
        folders = self.version().folders
        selected_folders = tuple(
            folder
            for folder in folders
            if partitions is None or _parse_partition_value(folder) in partitions
        )
        return self._scan(selected_folders).selectExpr(*self.schema.names)

    def read_audited(self) -> DataFrame:
        """Read all rows with the latest write's audit columns, which are null in partitions it did not rewrite."""
        version = self.version()
        audit_exprs = (
            f"if(write = '{version.write}', {name}, NULL) AS {name}"
            for name in self.audit.names
        )
        return self._scan(version.folders).selectExpr(*self.schema.names, *audit_exprs)

    def create(self) -> None:
        """Create or truncate the table by publishing an empty version."""
        self.publish(Version(self.version().number + 1))

    def confirm(self) -> None:
        """Publish a no-op version so that the previous run's audit values are no longer reported."""
        self.publish(self.version().followed_by("", [], replaced=[]))

    def write(self, rows: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Overwrite the table, or only the given partitions, with `rows`.

        Listed partitions that receive no rows are emptied. There is no shuffle, so each task writes
        a file for every partition value in its data.
        """
        base_version = self.version()
        write_id = self._new_token()
        partition_column = self.partition_by
        rows = self._stored_columns(rows)
        folder = f"write={write_id}"
        if partition_column is None:
            rows.write.parquet(
                f"{self.path}/{folder}", compression=HIGH_COMPRESSION_CODEC
            )
            new_folders = [folder]
        else:
            if self.partition_value is not None:
                rows = rows.withColumn(partition_column, self.partition_value)
            rows.write.partitionBy(partition_column).parquet(
                f"{self.path}/{folder}", compression=HIGH_COMPRESSION_CODEC
            )
            names = Folder(self.spark, f"{self.path}/{folder}").names()
            new_folders = [
                f"{folder}/{name}"
                for name in names
                if name.startswith(f"{partition_column}=")
            ]
        self.publish(base_version.followed_by(write_id, new_folders, partitions))

    def write_partition(
        self,
        rows: DataFrame,
        partition: str,
        drop_partitions: Collection[str] = (),
        split_by: Sequence[str] = (),
    ) -> None:
        """Overwrite one partition with `rows` without a shuffle, and remove `drop_partitions` from the table.

        The `split_by` columns define subpartitions, which filters on those columns can prune.
        """
        base_version = self.version()
        write_id = self._new_token()
        folder = f"write={write_id}/{self.partition_by}={partition}"
        rows = self._stored_columns(
            rows.withColumn(self.partition_by, F.lit(partition))
        )
        writer = rows.drop(self.partition_by).write.partitionBy(*split_by)
        writer.parquet(f"{self.path}/{folder}", compression=HIGH_COMPRESSION_CODEC)
        self.publish(
            base_version.followed_by(write_id, [folder], [partition, *drop_partitions])
        )

    def publish(self, version: Version) -> None:
        """Commit a version, making it visible to readers. Fails if another writer has committed the same number."""
        manifest = {
            "write": version.write,
            "folders": version.folders,
            "schema": self.schema.jsonValue(),
        }
        self._versions.add_text(_version_filename(version.number), json.dumps(manifest))
        logger.info("published version %d of %s", version.number, self.path)

    def unused_writes(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, for an external retention job to expire."""
        referenced_writes = {
            folder.partition("/")[0] for folder in self.version().folders
        }
        writes = (
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("write=")
        )
        return [
            f"{self.path}/{name}" for name in writes if name not in referenced_writes
        ]

    def remove_own_unused_writes(self) -> None:
        """Delete unreferenced writes made by this instance. DataFrames opened on them can no longer be read."""
        folder = Folder(self.spark, self.path)
        unused_paths = self.unused_writes()
        for name in self._own_writes:
            if f"{self.path}/{name}" in unused_paths:
                folder.filesystem.delete(folder.hadoop_path(name), True)

    def _new_token(self) -> str:
        write_id = uuid.uuid4().hex
        self._own_writes.add(f"write={write_id}")
        return write_id

    def _stored_columns(self, rows: DataFrame) -> DataFrame:
        write_schema = schemas.build_schema(self.schema, self.audit)
        check_schema(rows.schema, write_schema, self.path)
        return rows.selectExpr(*write_schema.names)

    def _scan(self, folders: tuple[str, ...]) -> DataFrame:
        """Read `folders`. They are immutable, so a repeated read reuses the last scan to avoid relisting files."""
        if folders not in self._last_scan:
            partition_columns = [
                name
                for name in ("write", self.partition_by)
                if name and name not in self.schema.names
            ]
            read_schema = schemas.build_schema(
                self.schema,
                self.audit,
                **dict.fromkeys(partition_columns, schemas.TEXT),
            )
            reader = self.spark.read.schema(read_schema).option("basePath", self.path)
            paths = [f"{self.path}/{folder}" for folder in folders]
            self._last_scan = {
                folders: (
                    reader.parquet(*paths)
                    if paths
                    else create_empty_df(self.spark, read_schema)
                )
            }
        return self._last_scan[folders]


def save(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema, partition_by)
    table.write(rows)
    return table.read()


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
