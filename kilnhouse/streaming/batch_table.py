"""Append-only tables written one micro-batch at a time."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from kilnhouse import schemas
from kilnhouse.operators.narrowing import (
    ROW_LOCATION_COLUMNS,
    filter_with_late_materialization,
)
from kilnhouse.session import HIGH_COMPRESSION_CODEC, materialize, scratch_folder
from kilnhouse.sources.table import Table

# Compact this many directories of the same tier into one, to limit the directory count of a long-running stream.
FOLDERS_PER_MERGE = 32
# Part of the storage layout: existing tables cannot be appended to with a different bucket count.
NUM_CUSTOMER_BUCKETS = 32


def customer_bucket() -> Column:
    """Return the hash bucket of `customer_id`, which colocates a customer's rows in one subpartition."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(NUM_CUSTOMER_BUCKETS)).cast("string")


def check_batch_sequence(batch_id: int, last_batch_id: int) -> None:
    """Raise if batch IDs go backwards, as when a stream loses its checkpoint but reuses its tables."""
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"batch {batch_id} comes after batch {last_batch_id}: checkpoint and tables do not match"
        )


class BatchTable:
    """An append-only table partitioned by batch ID, so a replayed batch overwrites its own rows.

    `part` is a low-cardinality string expression, such as a month. It subpartitions each batch so
    that later batches read only the subpartitions matching their rows. Batches are written without
    a shuffle and rebalanced by `part` during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: Column | None = None,
    ):
        self.table = Table(
            spark, path, schemas.build_schema(schema, part=schemas.TEXT), "batch_id"
        )
        self.part = F.lit("all") if part is None else part

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and read them back."""
        check_batch_sequence(
            batch_id, max(map(int, self.table.partitions()), default=-1)
        )
        self._merge_earlier(batch_id)
        self._write(rows.withColumn("part", self.part), batch_id)
        return self.table.read([str(batch_id)]).drop("part")

    def read(
        self, before: int | None = None, parts_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to batch IDs below `before` and subpartitions matching `parts_of`."""
        df = self.table.read(
            [
                partition
                for partition in self.table.partitions()
                if before is None or int(partition) < before
            ]
        )
        if parts_of is not None:
            df = df.filter(
                F.col("part").isin(
                    [
                        part
                        for (part,) in parts_of.select(self.part).distinct().collect()
                    ]
                )
            )
        return df.drop("part")

    def _write(
        self, rows: DataFrame, batch_id: int, absorbing: Collection[str] = ()
    ) -> None:
        self.table.write_partition(rows, str(batch_id), absorbing, split_by=["part"])

    def _merge_earlier(self, batch_id: int) -> None:
        """Periodically compact earlier batches into the previous batch's partition.

        This is safe because batches before the current one are never replayed.
        """
        num_batches = 1
        while batch_id and batch_id % (num_batches * FOLDERS_PER_MERGE) == 0:
            num_batches *= FOLDERS_PER_MERGE
        if num_batches > 1:
            partitions = {
                partition
                for partition in self.table.partitions()
                if batch_id - num_batches <= int(partition) < batch_id
            }
            self._write(
                self.table.read(partitions).hint("rebalance", "part"),
                batch_id - 1,
                absorbing=partitions,
            )


class DeduplicatedTable:
    """A batch table that deduplicates rows across all batches, however late the duplicates arrive.

    Without a watermark, a state store would have to retain every row indefinitely. Instead, the table
    itself serves as the state: each row stores a SHA-256 digest, and a batch reads only that column
    from the matching subpartitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, part: Column
    ):
        self.columns = schema.names
        self.batches = BatchTable(
            spark, path, schemas.build_schema(schema, digest=BinaryType()), part
        )

    def append_unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the distinct rows not present in any earlier batch."""
        digest = F.unhex(F.sha2(F.to_json(F.struct(*self.columns)), 256))
        with scratch_folder(rows.sparkSession, "batch") as scratch_dir:
            incoming_df = materialize(
                rows.select(*self.columns), scratch_dir, HIGH_COMPRESSION_CODEC
            )
            existing_digests_df = self.batches.read(
                before=batch_id, parts_of=incoming_df
            ).select("digest")

            def get_new_row_locations(located_df: DataFrame) -> DataFrame:
                incoming_digests_df = located_df.select(
                    digest.alias("digest"),
                    F.struct(*ROW_LOCATION_COLUMNS).alias("place"),
                )
                grouped = incoming_digests_df.unionByName(
                    existing_digests_df, allowMissingColumns=True
                ).groupBy("digest")
                first_occurrences_df = grouped.agg(
                    F.min("place").alias("place"),
                    F.bool_and(F.isnotnull("place")).alias("unseen"),
                )
                return first_occurrences_df.filter("unseen").select("place.*")

            new_df = filter_with_late_materialization(
                incoming_df, get_new_row_locations, scratch_dir
            ).withColumn("digest", digest)
            return self.batches.append(new_df, batch_id).drop("digest")

    def read(
        self, before: int | None = None, parts_of: DataFrame | None = None
    ) -> DataFrame:
        return self.batches.read(before, parts_of).drop("digest")
