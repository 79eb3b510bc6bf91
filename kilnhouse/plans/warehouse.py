"""Star schema storage and the load that upserts orders into it."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import DIMENSIONS, ENTITIES, ORDER, Dimension, Entity
from kilnhouse.functions.dates import period, collect_periods
from kilnhouse.operators.numbering import get_max_id
from kilnhouse.operators.relations import union_all
from kilnhouse.operators.upsert import (
    INSERTED,
    KEPT,
    UPDATED,
    MergeOptions,
    OnMatch,
    audit_schema,
    last_action,
    upsert,
)
from kilnhouse.plans.delivery import Delivery
from kilnhouse.plans.star import Star
from kilnhouse.plans.summary import SinkCounts
from kilnhouse.plans.validation import get_incomplete_orders
from kilnhouse.session import (
    HIGH_COMPRESSION_CODEC,
    cached,
    materialize,
    run_concurrently,
    scratch_folder,
)
from kilnhouse.sources.extracts import SOURCES, Source
from kilnhouse.sources.parquet import InputOverlay, read_table
from kilnhouse.sources.table import Table

QUARANTINED_ORDERS_SCHEMA = schemas.build_schema(
    schemas.STAGED, reasons=schemas.TEXT, run_id=schemas.TEXT
)


class Warehouse:
    """Three dimension tables, an order fact table partitioned by creation month, and a quarantine table.

    `seed_dir` points to an existing warehouse stored as plain Parquet tables. Each table is
    read from the seed until it is first written here; the seed itself is never modified.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.seed_dir = seed_dir
        self._read_seed = cache(partial(read_table, spark, seed_dir))
        self.tables = {
            dimension: Table(
                spark,
                f"{root}/{dimension.table}",
                dimension.schema,
                audit=audit_schema(dimension),
            )
            for dimension in DIMENSIONS
        }
        self.tables[ORDER] = Table(
            spark,
            f"{root}/{ORDER.table}",
            ORDER.schema,
            "order_month",
            period(),
            audit_schema(ORDER),
        )
        self.quarantine = Table(
            spark, f"{root}/quarantined_orders", QUARANTINED_ORDERS_SCHEMA, "run_id"
        )

    def create(self) -> None:
        """Create any missing dimension or fact table as an empty table."""
        for table in self.tables.values():
            if not table.exists():
                table.create()

    def read(self, entity: Entity) -> DataFrame:
        table = self.tables[entity]
        if table.exists():
            return table.read()
        if self.seed_dir is None:
            raise FileNotFoundError(
                f"{table.path} does not exist: create the warehouse or name a seed"
            )
        return self._read_seed(entity.table)

    def star(self, entities: Sequence[Entity] = ENTITIES) -> Star:
        """Return a snapshot of the tables that is unaffected by later writes."""
        dfs = run_concurrently(
            self.spark, *(partial(self.read, entity) for entity in entities)
        )
        return Star(
            {entity.table: df for entity, df in zip(entities, dfs, strict=True)}
        )

    def as_input(self) -> str:
        """Return the seed directory overlaid with the current tables, as input for named queries."""
        return InputOverlay(self.seed_dir, self.star().tables)

    def load(
        self,
        incoming_df: DataFrame,
        run_time: datetime,
        on_match: OnMatch = OnMatch.OVERWRITE,
        strict: bool = False,
        run_id: str | None = None,
    ) -> None:
        """Upsert orders in the staging schema into the dimensions concurrently, then into the fact table.

        Each merge is idempotent and each write is atomic, so a load interrupted at any
        point can be completed by rerunning it.
        """

        def stage(scratch_dir: str) -> Delivery:
            return Delivery.of_staged(
                materialize(incoming_df, scratch_dir, HIGH_COMPRESSION_CODEC)
            )

        self._load(
            stage,
            MergeOptions(run_time, on_match, strict),
            run_id or make_run_id(run_time),
        )

    def load_extracts(
        self, data_dir: str, options: MergeOptions, sources: Sequence[Source] = SOURCES
    ) -> None:
        """Like `load`, but read a directory of Parquet extracts and keep text columns out of the source joins."""
        self._load(
            partial(Delivery.of_extracts, self.spark, data_dir, sources),
            options,
            make_run_id(options.run_time),
        )

    def _load(
        self, stage: Callable[[str], Delivery], options: MergeOptions, run_id: str
    ) -> None:
        with scratch_folder(self.spark, "staging") as scratch_dir:
            batch, max_ids = run_concurrently(
                self.spark,
                partial(stage, scratch_dir),
                lambda: self.star().highest_ids(),
            )
            members = batch.members
            run_concurrently(
                self.spark,
                partial(self.set_aside, batch.suspects, run_id),
                *(
                    partial(
                        self.merge_dimension, dim, members[dim], options, max_ids[dim]
                    )
                    for dim in DIMENSIONS
                ),
            )
            self._merge_facts(batch, options, max_ids[ORDER])

    def set_aside(
        self,
        staged_df: DataFrame,
        run_id: str,
        dimensions: Sequence[Dimension] = DIMENSIONS,
    ) -> None:
        """Quarantine rows with an incomplete key. A rerun overwrites its own `run_id` partition."""
        self.quarantine.write_partition(
            get_incomplete_orders(staged_df, dimensions), run_id
        )

    def merge_dimension(
        self,
        dimension: Dimension,
        staged_df: DataFrame,
        options: MergeOptions,
        max_id: int | None = None,
    ) -> None:
        """Upsert dimension members from staged rows, including rows with an incomplete key for another dimension."""
        self._store(
            dimension,
            upsert(self.read(dimension), staged_df, dimension, options, max_id),
            options,
        )

    def merge_facts(
        self, staged_df: DataFrame, options: MergeOptions, max_id: int | None = None
    ) -> None:
        """Upsert the staged orders whose members exist in the dimension tables.

        The creation date is part of the merge key, so the join is pruned to the month partitions of the staged rows.
        """
        self._merge_facts(Delivery.of_staged(staged_df), options, max_id)

    def _merge_facts(
        self, batch: Delivery, options: MergeOptions, max_id: int | None
    ) -> None:
        table = self.tables[ORDER]
        all_facts_df = self.read(ORDER)
        months = collect_periods(batch.dates) if table.partitions() else None
        target_df = all_facts_df if months is None else table.read(months)
        id_offset = get_max_id(all_facts_df, ORDER.id) if max_id is None else max_id
        merged_df = upsert(
            target_df, batch.facts(self.star(DIMENSIONS)), ORDER, options, id_offset
        )
        self._store(ORDER, merged_df, options, months)

    def rewrite(self, entity: Entity, df: DataFrame) -> None:
        """Overwrite a table with `df` and its `action` column. No merge runs, so previous values are not recorded."""
        table = self.tables[entity]
        table.write(
            df.withColumn(
                "previous", F.lit(None).cast(table.audit["previous"].dataType)
            )
        )

    def _store(
        self,
        entity: Entity,
        merged_df: DataFrame,
        options: MergeOptions,
        months: list[str] | None = None,
    ) -> None:
        """Write a merge result. If only changed rows are timestamped, skip unchanged tables and partitions."""
        table = self.tables[entity]
        if options.on_match is OnMatch.OVERWRITE or not table.partitions():
            table.write(merged_df, months)
            return
        with cached(merged_df):
            changed_df = merged_df.filter(F.col("action") != KEPT)
            if changed_df.isEmpty():
                table.confirm()
            elif table.partition_by:
                months = collect_periods(changed_df)
                table.write(merged_df.filter(period().isin(months)), months)
            else:
                table.write(merged_df)

    def last_merge(self, entity: Entity) -> DataFrame:
        """Return a table with each row's `action` in the latest merge and its `prior_id` (null if inserted)."""
        prior_id = F.when(last_action() != INSERTED, F.col(entity.id))
        audited_df = self.tables[entity].read_audited()
        return audited_df.select(
            prior_id.alias("prior_id"),
            *entity.schema.names,
            last_action().alias("action"),
        )

    def last_load_summary(self) -> DataFrame:
        """Return the latest load's row counts per table: before, inserted, matched, changed and after."""
        action = last_action()
        return union_all(
            table.read_audited().select(
                F.lit(entity.table).alias("table_name"),
                F.count_if(action != INSERTED).alias("rows_before"),
                F.count_if(action == INSERTED).alias("inserted"),
                F.count_if(action == UPDATED).alias("matched"),
                F.count("previous").alias("changed"),
                F.count("*").alias("rows_after"),
            )
            for entity, table in self.tables.items()
        )

    def last_load_counts(self, run_id: str) -> tuple[SinkCounts, ...]:
        """Return the latest load's row counts per table, including the quarantined rows attributed to each table."""
        reject_exprs = [
            *(F.count_if(~dimension.has_key()) for dimension in DIMENSIONS),
            F.count("*"),
        ]
        rejected = (
            self.quarantine.read([run_id])
            .select(*reject_exprs)
            .toDF(*(entity.table for entity in ENTITIES))
            .first()
        )
        summary = {row.table_name: row for row in self.last_load_summary().collect()}
        return tuple(
            SinkCounts(
                name,
                summary[name].rows_before,
                summary[name].inserted,
                summary[name].matched,
                rejected=count,
            )
            for name, count in rejected.asDict().items()
        )

    def last_load_changes(self) -> DataFrame:
        """Return every value overwritten by the latest load, with old and new values cast to strings."""
        return union_all(
            _get_overwritten_values(table.read_audited(), entity)
            for entity, table in self.tables.items()
        )


def make_run_id(run_time: datetime) -> str:
    """Build the run ID that identifies a batch load's quarantine partition."""
    return run_time.strftime("%Y%m%dT%H%M%S")


def _get_overwritten_values(audited_df: DataFrame, entity: Entity) -> DataFrame:
    changes = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in entity.attributes
    )
    return (
        audited_df.filter(F.isnotnull("previous"))
        .select(
            F.lit(entity.table).alias("table_name"),
            F.col(entity.id).alias("row_id"),
            F.inline(F.array(*changes)),
        )
        .filter(~F.equal_null("old_value", "new_value"))
    )
