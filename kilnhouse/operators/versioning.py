"""Slowly changing dimension (SCD) Type 2 merges that keep previous attributes as dated versions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnhouse import schemas
from kilnhouse.entities import Entity
from kilnhouse.functions.dates import timestamp_ntz_literal
from kilnhouse.operators.relations import lookup
from kilnhouse.operators.upsert import filter_new_keys


def history_schema(entity: Entity) -> StructType:
    """Return the SCD2 history schema. `prior_id` is null for dimension members added after the initial load."""
    return schemas.build_schema(
        schemas.build_schema(prior_id=schemas.BIGINT),
        StructType([entity.schema[name] for name in entity.values]),
        version=schemas.INT,
        valid_from=schemas.TIMESTAMP_NTZ,
        valid_to=schemas.TIMESTAMP_NTZ,
    )


def create_initial_versions(df: DataFrame, entity: Entity) -> DataFrame:
    """Create the initial history, with each row as an open version 1 valid from its load timestamp."""
    initial_columns = {
        "prior_id": F.col(entity.id),
        "version": F.lit(1),
        "valid_from": F.col("load_dttm"),
        "valid_to": F.lit(None).cast(schemas.TIMESTAMP_NTZ),
    }
    return df.withColumns(initial_columns).select(*history_schema(entity).names)


def merge_scd2(
    history: DataFrame, updates: DataFrame, entity: Entity, run_time: datetime
) -> DataFrame:
    """Merge the output of `deduplicate_by_key` into `history` and return the result.

    A current version whose attributes changed is closed at `run_time`, when the new version starts.
    New keys are inserted as version 1. The merge is idempotent.
    """
    effective_time = timestamp_ntz_literal(run_time)
    incoming = F.col("incoming")
    new_values = {name: incoming[name] for name in entity.attributes} | {
        "valid_from": effective_time
    }
    should_close = F.isnull("valid_to") & (incoming != entity.state())
    is_new_version = F.col("_successor")

    updated_history = (
        lookup(history, updates, entity.key, "left")
        .withColumn("_ends", should_close)
        .withColumn(
            "_successor",
            F.explode(
                F.when(should_close, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn(
            "valid_to",
            F.when(F.col("_ends") & ~is_new_version, effective_time).otherwise(
                F.col("valid_to")
            ),
        )
        .withColumn("version", F.col("version") + is_new_version.cast("int"))
        .withColumns(
            {
                name: F.when(is_new_version, value).otherwise(F.col(name))
                for name, value in new_values.items()
            }
        )
    )
    inserts = filter_new_keys(updates, history, entity).withColumns(
        new_values | {"version": F.lit(1)}
    )
    return updated_history.unionByName(inserts, allowMissingColumns=True).select(
        *history_schema(entity).names
    )
