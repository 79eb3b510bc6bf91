"""Upsert source rows into a target table by natural key."""

from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnhouse import schemas
from kilnhouse.entities import Entity, Fact
from kilnhouse.functions.dates import timestamp_ntz_literal
from kilnhouse.operators.numbering import get_max_id, assign_surrogate_ids
from kilnhouse.operators.relations import lookup

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


class OnMatch(Enum):
    """Update policy for a target row whose key matches a source row."""

    OVERWRITE = "overwrite"
    """Always write the source values and the run time, even if nothing changed."""

    IF_CHANGED = "if-changed"
    """Update only if a value differs, which keeps the next incremental report refresh small."""

    IF_GREATER = "if-greater"
    """Update only if the source state is greater than the target state, so arrival order does not matter."""


@dataclass(frozen=True)
class MergeOptions:
    """Options for a merge run. With `strict`, conflicting source rows for the same key fail the job."""

    run_time: datetime
    on_match: OnMatch = OnMatch.OVERWRITE
    strict: bool = False


def audit_schema(entity: Entity) -> StructType:
    """Return the schema of the audit columns `upsert` adds: the action and a changed row's previous attributes."""
    attributes = StructType([entity.schema[name] for name in entity.attributes])
    return schemas.build_schema(action=schemas.TEXT, previous=attributes)


def last_action() -> Column:
    """Return each row's action in the latest write, defaulting to `KEPT` for partitions that were not rewritten."""
    return F.coalesce("action", F.lit(KEPT))


def deduplicate_by_key(
    source: DataFrame, entity: Entity, strict: bool = False
) -> DataFrame:
    """Return one row per complete key, with its maximum state in the `incoming` struct.

    Hot keys are aggregated map-side. With `strict`, conflicting states for the same key
    fail the job instead.
    """
    max_state = F.max(entity.state())
    if strict:
        error_message = F.concat(
            F.lit(f"conflicting {entity.name} rows for "),
            F.to_json(F.struct(*entity.key)),
        )
        max_state = F.when(max_state == F.min(entity.state()), max_state).otherwise(
            F.raise_error(error_message)
        )
    return (
        source.filter(entity.has_key())
        .groupBy(*entity.key)
        .agg(max_state.alias("incoming"))
    )


def filter_new_keys(updates: DataFrame, target: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows of the deduplicated `updates` whose key is not in `target`.

    Avoids an anti join, which would be pushed below the deduplication aggregate and make Spark
    recompute it instead of reusing its shuffle.
    """
    existing_keys = target.groupBy(*entity.key).count()
    return (
        updates.join(existing_keys, list(entity.key), "left")
        .filter(F.isnull("count"))
        .drop("count")
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    entity: Entity,
    options: MergeOptions,
    last_id: Column | int | None = None,
) -> DataFrame:
    """Merge `source` into `target` and return the result with the `audit_schema` columns.

    All target rows with a matching key are updated according to `options`, new keys are inserted, and nothing
    is deleted. New ids are greater than `last_id`, which defaults to the maximum id in `target`.
    """
    updates = deduplicate_by_key(source, entity, options.strict)
    max_id = get_max_id(target, entity.id) if last_id is None else F.lit(last_id)
    if isinstance(entity, Fact):
        # Fact keys are nearly unique, so a single full outer join suffices and shuffles the target only once.
        joined = assign_surrogate_ids(
            target.join(updates, list(entity.key), "full"),
            "new_id",
            [entity.id, *entity.key],
            max_id,
        )
    else:
        # Many dimension rows may have the same key or a null key, and Spark cannot split a hot key in a full outer join.
        inserts = assign_surrogate_ids(
            filter_new_keys(updates, target, entity), "new_id", entity.key, max_id
        )
        joined = lookup(target, updates, entity.key, "left").unionByName(
            inserts, allowMissingColumns=True
        )

    incoming = F.col("incoming")
    current = entity.state()
    is_new = F.isnull(entity.id)
    is_matched = incoming.isNotNull()
    is_changed = incoming != current
    conditions = {
        OnMatch.OVERWRITE: is_matched,
        OnMatch.IF_CHANGED: is_changed,
        OnMatch.IF_GREATER: incoming > current,
    }
    should_write = is_new | conditions[options.on_match]
    new_values = {name: incoming[name] for name in entity.attributes} | {
        "load_dttm": timestamp_ntz_literal(options.run_time)
    }
    merged = joined.withColumns(
        {
            entity.id: F.coalesce(entity.id, "new_id"),
            **{
                name: F.when(should_write, value).otherwise(F.col(name))
                for name, value in new_values.items()
            },
            "previous": F.when(
                ~is_new & should_write & is_changed, F.struct(*entity.attributes)
            ),
            "action": F.when(is_new, INSERTED)
            .when(should_write, UPDATED)
            .otherwise(KEPT),
        }
    )
    return merged.select(*entity.schema.names, "action", "previous")
