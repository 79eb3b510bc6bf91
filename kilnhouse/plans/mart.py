"""Customer report mart: full build, incremental refresh and backfill."""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilnhouse import schemas
from kilnhouse.entities import CRAFTSMAN, CUSTOMER
from kilnhouse.functions.dates import periods_between
from kilnhouse.functions.money import total
from kilnhouse.operators.constraints import filter_valid_rows, find_violations
from kilnhouse.operators.id_set import IdSet
from kilnhouse.operators.narrowing import filter_with_late_materialization
from kilnhouse.operators.numbering import get_max_id, assign_surrogate_ids
from kilnhouse.operators.relations import hot_keys, union_all
from kilnhouse.operators.upsert import INSERTED, KEPT, UPDATED, last_action
from kilnhouse.plans.changes import (
    next_watermark,
    count_changed_orders,
    get_delta_load_times,
)
from kilnhouse.plans.load_log import LoadLog
from kilnhouse.plans.report import (
    UNVALIDATED_REPORT_SCHEMA,
    order_lines,
    product_lines,
    report_rows,
)
from kilnhouse.plans.star import Star, load_time
from kilnhouse.plans.summary import IncrementResult, SinkCounts
from kilnhouse.session import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    run_concurrently,
    scratch_folder,
    written,
)
from kilnhouse.sources.table import Table

logger = logging.getLogger(__name__)

MART_KEY = ["customer_id", "report_period"]
REJECTED_ROWS_SCHEMA = schemas.build_schema(
    UNVALIDATED_REPORT_SCHEMA, column_name=schemas.TEXT, problem=schemas.TEXT
)

# Filters existing rows to those inside (True) or outside (False) the scope of a refresh.
ScopeFilter = Callable[[DataFrame, bool], DataFrame]
# A predicate on `customer_id` and the report for the matching customers.
ReportPart = tuple[Column, DataFrame]


class Mart:
    """The customer report partitioned by period, its rejected rows and the load log.

    Every customer-month with orders is in either `rows` or `rejected`. The log is written
    last, so it is never ahead of the mart, and a run interrupted at any point can be
    completed by rerunning it. `restated` lists the customers recomputed by the latest run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        audit_schema = schemas.build_schema(action=schemas.TEXT)
        self.rows = Table(
            spark,
            f"{root}/customer_report",
            schemas.MART,
            "report_period",
            audit=audit_schema,
        )
        self.rejected = Table(
            spark, f"{root}/customer_report_rejected", REJECTED_ROWS_SCHEMA
        )
        self.restated = Table(
            spark,
            f"{root}/customer_report_restated",
            schemas.build_schema(customer_id=schemas.BIGINT),
        )
        self.log = LoadLog(spark, root)

    def reset(self) -> None:
        """Recreate the load log and the mart as empty tables."""
        for table in (self.log.table, self.rows, self.rejected, self.restated):
            table.create()

    def read(self) -> DataFrame:
        return self.rows.read()

    def last_refresh(self) -> DataFrame:
        """Return the mart with each row's `action` in the latest run: kept, inserted or updated (even if unchanged)."""
        restated_df = self.restated.read().withColumn("restated", F.lit(True))
        action = F.when(F.col("restated") & (last_action() == KEPT), UPDATED).otherwise(
            last_action()
        )
        audited_df = self.rows.read_audited().join(restated_df, "customer_id", "left")
        return audited_df.select(*schemas.MART.names, action.alias("action"))

    def with_log_state(self) -> DataFrame:
        """Return the mart with freshness columns: the number of logged runs and the date of the latest log entry."""
        log_df = self.log.table.read()
        aggregations = {
            "log_rows": F.count("*"),
            "logged_date": F.max_by("load_dttm", "id"),
        }
        return self.read().withColumns(
            {name: log_df.select(expr).scalar() for name, expr in aggregations.items()}
        )

    def build(self, star: Star, run_date: date) -> None:
        """Rebuild the mart from all orders, reset the load log and log the run."""
        self.log.append(self.fill(star, run_date))

    def fill(self, star: Star, run_date: date) -> date:
        """Overwrite the mart with a report on all orders, truncate the load log and return the date to log.

        No table is modified until the report is computed, and existing rows remain until the new ones are written.
        """
        with scratch_folder(self.spark, "report") as scratch:
            parts = _build_report_parts(star, scratch)
            report = materialize(
                union_all(df for _, df in parts), scratch, HIGH_COMPRESSION_CODEC
            )
            for table in (
                self.log.table,
                self.restated,
                *(() if self.rows.exists() else (self.rows,)),
            ):
                table.create()
            valid_df = assign_surrogate_ids(
                filter_valid_rows(report, schemas.CUSTOMER_REPORT),
                "id",
                MART_KEY,
                F.lit(0),
            )
            logged_date, *_ = run_concurrently(
                self.spark,
                partial(_get_last_dimension_load_date, report, star, scratch),
                partial(
                    self.rows.write, valid_df.withColumn("action", F.lit(INSERTED))
                ),
                partial(
                    self.rejected.write, get_rejected_rows(report).hint("rebalance")
                ),
            )
        return logged_date or run_date

    def increment(self, star: Star, run_date: date) -> IncrementResult:
        """Recompute the full history of every customer with an order that changed since the watermark."""
        watermark, log_count = run_concurrently(
            self.spark, self.log.watermark, self.log.table.read().count
        )
        changes = get_delta_load_times(star, watermark).groupBy("customer_id")
        changes = changes.agg(
            count_changed_orders().alias("delta_orders"),
            F.max("members_loaded").alias("members_loaded"),
        )
        with scratch_folder(self.spark, "changes") as scratch:
            affected_df = materialize(changes, scratch)
            scope_filter = IdSet.of(affected_df, "customer_id", scratch).pick
            known_df = (
                scope_filter(self.read().select("customer_id"))
                .distinct()
                .withColumn("known", F.lit(True))
            )
            summary_df = affected_df.join(known_df, "customer_id", "left").select(
                count_changed_orders(),
                F.count("known"),
                F.count_if(F.isnull("known")),
                next_watermark(run_date),
            )
            parts = _build_report_parts(star, scratch, of_customers=scope_filter)
            write_restated = partial(self.restated.write, affected_df)
            summary, counts = run_concurrently(
                self.spark,
                summary_df.first,
                partial(self._replace, parts, scope_filter, write_restated),
            )
        result = IncrementResult(
            run_date,
            watermark,
            *summary,
            (counts, SinkCounts("log", log_count, inserted=1)),
        )
        self.log.append(result.logged_date)
        logger.info("finished %s", result)
        return result

    def restate_customers(
        self, affected_df: DataFrame, lines: DataFrame, customers: DataFrame
    ) -> SinkCounts:
        """Recompute the rows for the distinct customer ids in `affected_df` from `lines`, their full order history."""
        with scratch_folder(self.spark, "changes") as scratch:
            scope_filter = IdSet.of(affected_df, "customer_id", scratch).pick
            report_part = F.lit(True), report_rows(lines, customers)
            return self._replace(
                [report_part], scope_filter, partial(self.restated.write, affected_df)
            )

    def drop_unknown_customers(self, star: Star) -> None:
        """Delete rows for customers removed from the dimension, since incremental runs do not detect deletes."""
        customer_ids_df = (
            self.read()
            .select("customer_id")
            .union(self.rejected.read().select("customer_id"))
            .distinct()
        )
        with written(
            customer_ids_df.join(star[CUSTOMER], "customer_id", "left_anti"), "changes"
        ) as orphaned_df:
            self.restate_customers(
                orphaned_df, order_lines(star).limit(0), star[CUSTOMER]
            )

    def backfill(self, star: Star, first_period: str, last_period: str) -> None:
        """Rebuild an inclusive range of periods, leaving other periods and the load log unchanged."""
        periods = periods_between(first_period, last_period)
        month_filter = F.col("month").between(
            F.to_date(F.lit(first_period)), F.to_date(F.lit(last_period))
        )

        def filter_by_period(df: DataFrame, in_scope: bool) -> DataFrame:
            return df.filter(F.col("report_period").isin(periods) == in_scope)

        with scratch_folder(self.spark, "backfill") as scratch:
            self._replace(
                _build_report_parts(star, scratch, month_filter),
                filter_by_period,
                self.restated.create,
            )

    def catch_up(self, star: Star, run_dates: Iterable[date]) -> DataFrame:
        """Run missed increments in order, each as of midnight on its run date, and return one summary row per run."""
        summaries = []
        for run_date in run_dates:
            result = self.increment(star.as_of(run_date), run_date)
            summaries.append(
                self.read().select(
                    F.lit(result.run_date).alias("run_date"),
                    F.lit(result.watermark).alias("watermark"),
                    F.lit(result.delta_orders).cast("long").alias("delta_orders"),
                    F.lit(result.known_customers).cast("long").alias("known_customers"),
                    F.lit(result.new_customers).cast("long").alias("new_customers"),
                    F.count("*").alias("mart_rows"),
                    total("customer_money").alias("mart_money"),
                    F.lit(result.logged_date).alias("logged_date"),
                )
            )
        return union_all(summaries)

    def _replace(
        self,
        parts: list[ReportPart],
        scope_filter: ScopeFilter,
        write_restated: Callable[[], None],
    ) -> SinkCounts:
        """Replace the rows matching `scope_filter` with a new report, rewriting only the partitions that changed."""
        with scratch_folder(self.spark, "report") as scratch:
            existing_df = scope_filter(
                self.read().select(
                    "id", *MART_KEY, _values_hash().alias("values_hash")
                ),
                True,
            )
            report = union_all(
                _join_existing_rows(df, existing_df.filter(predicate))
                for predicate, df in parts
            )
            report = materialize(report, scratch, HIGH_COMPRESSION_CODEC)
            valid_df = filter_valid_rows(
                report,
                schemas.build_schema(
                    schemas.CUSTOMER_REPORT, [report.schema["former"]]
                ),
            )
            rejected_df = scope_filter(self.rejected.read(), False).unionByName(
                get_rejected_rows(report)
            )
            period_counts, rows_before, report_count, *_ = run_concurrently(
                self.spark,
                _count_changes_by_period(
                    scope_filter(self.read(), True), valid_df
                ).collect,
                self.read().count,
                report.count,
                partial(self.rejected.write, rejected_df.hint("rebalance")),
                write_restated,
            )
            self._write_periods(
                valid_df,
                scope_filter,
                [row.report_period for row in period_counts if row.changed],
                scratch,
            )
        inserted, updated, removed = (
            sum(row[name] for row in period_counts)
            for name in (INSERTED, UPDATED, "removed")
        )
        return SinkCounts(
            "mart",
            rows_before,
            inserted,
            updated,
            removed,
            report_count - inserted - updated,
        )

    def _write_periods(
        self,
        valid_df: DataFrame,
        scope_filter: ScopeFilter,
        periods: list[str],
        scratch: str,
    ) -> None:
        if not periods:
            self.rows.confirm()
            return
        upserts_df = (
            valid_df.filter(F.col("report_period").isin(periods))
            .select("*", "former.id")
            .drop("former")
        )
        restated_df = assign_surrogate_ids(
            upserts_df, "new_id", ["id", *MART_KEY], get_max_id(self.read(), "id")
        ).withColumns(
            {
                "id": F.coalesce("id", "new_id"),
                "action": F.nvl2("id", F.lit(UPDATED), F.lit(INSERTED)),
            }
        )
        unaffected_df = filter_with_late_materialization(
            self.rows.read(periods), lambda df: scope_filter(df, False), scratch
        )
        self.rows.write(
            restated_df.drop("new_id").unionByName(
                unaffected_df.withColumn("action", F.lit(KEPT))
            ),
            periods,
        )


def _build_report_parts(
    star: Star,
    scratch: str,
    month_filter: Column | None = None,
    of_customers: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[ReportPart]:
    """Build one report part for customers that each fit in one task, and another for any hot keys that must be split."""
    facts = of_customers(star.facts)
    customers = of_customers(star[CUSTOMER])
    lines, hot_customer_ids = run_concurrently(
        facts.sparkSession,
        partial(product_lines, star.with_facts(facts), scratch),
        partial(hot_keys, facts, "customer_id"),
    )
    is_hot_key = F.col("customer_id").isin(hot_customer_ids)
    predicates = (
        {False: ~is_hot_key, True: is_hot_key}
        if hot_customer_ids
        else {False: F.lit(True)}
    )
    return [
        (
            predicate,
            report_rows(
                lines.filter(predicate),
                customers.filter(predicate),
                month_filter,
                split,
            ),
        )
        for split, predicate in predicates.items()
    ]


def _get_last_dimension_load_date(
    report: DataFrame, star: Star, scratch: str
) -> date | None:
    """Return the latest load date of any dimension row referenced by an order.

    The report already has this date for products and customers, so only craftsmen loaded after it are joined.
    """
    [latest_date] = report.select(F.max("members_loaded")).first()
    newer_craftsmen = (
        star[CRAFTSMAN].filter(F.to_date("load_dttm") > latest_date)
        if latest_date
        else star[CRAFTSMAN]
    )
    if newer_craftsmen.isEmpty():
        return latest_date
    orders = star.with_facts(
        IdSet.of(newer_craftsmen, CRAFTSMAN.id, scratch).pick(star.facts)
    ).orders()
    return (
        orders.select(F.to_date(F.max(load_time(CRAFTSMAN)))).first()[0] or latest_date
    )


def _values_hash() -> Column:
    return F.xxhash64(*schemas.CUSTOMER_REPORT.names)


def _join_existing_rows(report: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add a `former` struct with the `id` and `values_hash` of the matching existing row, both null if unmatched.

    The report is already partitioned by customer, so joining one small array of months per customer does not shuffle it.
    """
    months_df = (
        existing_df.repartition("customer_id")
        .groupBy("customer_id")
        .agg(
            F.collect_list(F.struct("report_period", "id", "values_hash")).alias(
                "months"
            )
        )
    )
    matching_month = F.expr(
        "get(months, int(array_position(months.report_period, report_period)) - 1)"
    )
    existing_row = F.struct(
        *(matching_month[name].alias(name) for name in ("id", "values_hash"))
    )
    return (
        report.join(months_df, "customer_id", "left")
        .withColumn("former", existing_row)
        .drop("months")
    )


def _count_changes_by_period(
    existing_df: DataFrame, recomputed_df: DataFrame
) -> DataFrame:
    """Count the inserted, updated and removed rows per period, and how many of them actually `changed`."""
    before_df = existing_df.select("report_period", F.lit(True).alias("stored"))
    after_df = recomputed_df.select(
        "report_period",
        F.col("former.values_hash").alias("old"),
        _values_hash().alias("new"),
    )
    by_period = before_df.unionByName(after_df, allowMissingColumns=True).groupBy(
        "report_period"
    )
    removed_sql = "count(stored) - count(old)"
    return by_period.agg(
        F.expr("count(new) - count(old)").alias(INSERTED),
        F.count("old").alias(UPDATED),
        F.expr(f"{removed_sql} AS removed"),
        F.expr(f"count_if(old IS DISTINCT FROM new) + {removed_sql} AS changed"),
    )


def build_valid_report(star: Star) -> DataFrame:
    """Return the rows that a mart built from `star` would contain, without writing them.

    `top_craftsman_id` is omitted: it is never null, so it cannot affect validation, and it requires an extra pass.
    """
    schema = StructType(
        [field for field in schemas.CUSTOMER_REPORT if field.name != "top_craftsman_id"]
    )
    return filter_valid_rows(report_rows(order_lines(star), star[CUSTOMER]), schema)


def get_rejected_rows(report: DataFrame) -> DataFrame:
    """Return the report rows that violate the mart's constraints, one row per invalid column."""
    return find_violations(report, schemas.CUSTOMER_REPORT).select(
        *REJECTED_ROWS_SCHEMA.names
    )
