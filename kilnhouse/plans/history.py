"""SCD Type 2 dimension history, which preserves the attribute values that upserts overwrite."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kilnhouse.entities import Dimension
from kilnhouse.operators.upsert import deduplicate_by_key
from kilnhouse.operators.versioning import (
    merge_scd2,
    create_initial_versions,
    history_schema,
)
from kilnhouse.sources.table import Table


class DimensionHistory:
    """An SCD Type 2 table holding all versions of one dimension's members."""

    def __init__(self, spark: SparkSession, root: str, dimension: Dimension):
        self.dimension = dimension
        self.table = Table(
            spark, f"{root}/{dimension.name}_history", history_schema(dimension)
        )

    def merge(
        self, incoming: DataFrame, dimension_df: DataFrame | None, run_time: datetime
    ) -> None:
        """Merge new versions from the incoming orders. `dimension_df` is only needed to seed the first merge."""
        versions = (
            self.table.read()
            if self.table.exists()
            else create_initial_versions(dimension_df, self.dimension)
        )
        self.table.write(
            merge_scd2(
                versions,
                deduplicate_by_key(incoming, self.dimension),
                self.dimension,
                run_time,
            )
        )
