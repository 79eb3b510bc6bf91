"""Read streaming feeds and process them in micro-batches."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilnhouse import schemas
from kilnhouse.operators.relations import union_all
from kilnhouse.sources.folder import Folder
from kilnhouse.sources.parquet import has_missing_columns, with_sentinel_defaults

MAX_BATCH_BYTES = 64 << 30


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    table_name: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from `<feed_dir>/<table_name>` with the table's declared schema.

    A batch fails if one of its files is missing a declared column or stores it with an incompatible type.
    """
    schema = schemas.INPUT_TABLES[table_name]
    reader = spark.readStream.schema(with_sentinel_defaults(schema)).option(
        "maxBytesPerTrigger", batch_bytes
    )
    df = reader.parquet(f"{feed_dir}/{table_name}", recursiveFileLookup=True)
    # Use one filter per column: constraint propagation expands a predicate for every combination of its columns and aliases.
    for field in schema:
        missing_column_error = F.raise_error(
            f"{table_name}: a file is missing {field.name}"
        )
        df = df.filter(
            F.when(has_missing_columns([field]), missing_column_error).otherwise(True)
        )
    return df.select(*(F.col(name).alias(name, metadata={}) for name in schema.names))


class FeedJob(ABC):
    """Base class for streaming jobs, with static tables in `input_dir` and results and checkpoints in `output_dir`.

    After a restart, Spark replays the unfinished batch with the same ID, so `process` must be
    idempotent to provide exactly-once semantics.
    """

    name: str
    feeds: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        self.spark = spark
        self.input_dir = input_dir
        self.checkpoint_dir = f"{output_dir}/_checkpoints/{self.name}"
        self._owners = Folder(spark, f"{output_dir}/_streams")

    def start(
        self,
        feed_dir: str | None = None,
        interval: str | None = None,
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint, reading from `feed_dir` (default: the input directory).

        The job polls for new files every `interval`. Without an interval, it processes the available data and stops.
        """
        feeds = {
            table_name: read_feed(
                self.spark, feed_dir or self.input_dir, table_name, batch_bytes
            )
            for table_name in self.feeds
        }
        writer = (
            self.prepare(feeds)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(self._process_own)
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def prepare(self, feeds: Mapping[str, DataFrame]) -> DataFrame:
        """Build the stream consumed by `process`. Defaults to the union of all feeds, tagged with a `feed` column."""
        tagged_dfs = (
            df.withColumn("feed", F.lit(table_name)) for table_name, df in feeds.items()
        )
        return union_all(tagged_dfs, allow_missing=True)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def _process_own(self, batch_df: DataFrame, batch_id: int) -> None:
        """Verify that this stream owns the output tables, then process the batch.

        The first stream to write the tables owns them, because a new checkpoint would reset the batch IDs.
        """
        stream_id = json.loads(
            Folder(self.spark, self.checkpoint_dir).read_text("metadata")
        )["id"]
        if not self._owners.holds(self.name):
            self._owners.add_text(self.name, stream_id)
        if self._owners.read_text(self.name) != stream_id:
            raise RuntimeError(
                f"{self.checkpoint_dir} is another stream's: checkpoint and tables do not match"
            )
        self.process(batch_df, batch_id)


def select_feed_rows(batch_df: DataFrame, table_name: str) -> DataFrame:
    """Filter a batch to one feed and select that table's columns."""
    return batch_df.filter(F.col("feed") == table_name).select(
        *schemas.INPUT_TABLES[table_name].names
    )
