"""Customer report: spend, order counts, top category and top craftsman per customer and month.

To handle skew, a customer with, say, a third of all orders is split across many tasks and pre-aggregated
to one row per month, per category and per craftsman before any sort or join by customer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import CRAFTSMAN, PRODUCT, Dimension
from kilnhouse.functions.dates import completion_days, month_start, period
from kilnhouse.functions.money import mean_amount, platform_share
from kilnhouse.functions.status import status_counts
from kilnhouse.operators.id_set import IdSet
from kilnhouse.operators.percentiles import MEDIAN, percentile
from kilnhouse.operators.ranking import most_frequent_value
from kilnhouse.operators.relations import gathered_by, alias_columns, shared_by
from kilnhouse.plans.star import Star, load_time

ORDER_LINES_SCHEMA = schemas.build_schema(
    order_id=schemas.BIGINT,
    customer_id=schemas.BIGINT,
    craftsman_id=schemas.BIGINT,
    product_type=schemas.TEXT,
    product_price=schemas.MONEY,
    order_status=schemas.TEXT,
    month=schemas.DATE,
    days=schemas.INT,
    members_loaded=schemas.DATE,
)

AMOUNT_COLUMNS = ("customer_money", "platform_money", "avg_price_order")

# Report schema before the mart's constraints are applied. Amount columns are widened to avoid overflow.
UNVALIDATED_REPORT_SCHEMA = schemas.build_schema(
    **{
        field.name: (
            schemas.MONEY_TOTAL if field.name in AMOUNT_COLUMNS else field.dataType
        )
        for field in schemas.CUSTOMER_REPORT
    }
)


def order_lines(star: Star) -> DataFrame:
    """Return the report's input columns for each fact with a matching craftsman and product."""
    return _build_order_lines(star, CRAFTSMAN, PRODUCT)


def product_lines(star: Star, folder: str) -> DataFrame:
    """Like `order_lines`, but derive `members_loaded` from the product dimension only.

    Only the craftsman ids are needed, so they filter the facts in place of a full dimension join.
    The scratch `folder` must exist for as long as the result is used.
    """
    return _build_order_lines(
        star.with_facts(
            IdSet.of(star[CRAFTSMAN], CRAFTSMAN.id, folder).pick(star.facts)
        ),
        PRODUCT,
    )


def _build_order_lines(star: Star, *dimensions: Dimension) -> DataFrame:
    derived_columns = {
        "month": month_start(),
        "days": completion_days(),
        "members_loaded": F.to_date(
            F.greatest(F.lit(None), *map(load_time, dimensions))
        ),
    }
    return (
        star.joined(*dimensions)
        .withColumns(derived_columns)
        .select(*ORDER_LINES_SCHEMA.names)
    )


def median_days() -> Column:
    """Aggregate a prepared histogram of `days` to the median used in reports, or 0 if no order was completed."""
    return F.zeroifnull(percentile("days", MEDIAN)).cast(schemas.DAYS)


def compute_monthly_metrics(lines: DataFrame) -> DataFrame:
    """Compute amounts, order counts and the exact median completion time per customer and month.

    Spark's median keeps one count per distinct `days` value, so each group's state is bounded by the date range.
    """
    aggregations = {
        "customer_money": F.sum("product_price"),
        "priced_orders": F.count("product_price"),
        "count_order": F.count("*"),
        **status_counts(),
        "median_time_order_completed": F.zeroifnull(F.median("days")).cast(
            schemas.DAYS
        ),
        "members_loaded": F.max("members_loaded"),
        # Derived from an aggregate to prevent predicate pushdown into just this branch of the shared input.
        "report_period": period(F.max("month")),
    }
    monthly_df = lines.groupBy("customer_id", "month").agg(*alias_columns(aggregations))
    return monthly_df.withColumns(
        {
            "customer_money": F.col("customer_money").cast(schemas.MONEY_TOTAL),
            "platform_money": platform_share("customer_money"),
            "avg_price_order": mean_amount("customer_money", "priced_orders"),
        }
    )


def count_orders_by(lines: DataFrame, group_column: str) -> DataFrame:
    """Count orders per customer and value of `group_column`."""
    return lines.groupBy("customer_id", group_column).count()


def report_rows(
    lines: DataFrame,
    customers: DataFrame,
    months: Column | None = None,
    split: bool = True,
) -> DataFrame:
    """Build one report row per known customer and month, with the latest load date of its dimension rows.

    `months` is a predicate on `month` that filters the output. The top category and craftsman
    are always computed from all of a customer's lines. If every customer fits in a single
    task, disabling `split` avoids every shuffle after the first.
    """
    lines = (shared_by if split else gathered_by)(lines.drop("order_id"), "customer_id")
    report_df = compute_monthly_metrics(
        lines if months is None else lines.filter(months)
    )
    for column, alias in {
        "product_type": "top_product_category",
        "craftsman_id": "top_craftsman_id",
    }.items():
        top_values_df = (
            count_orders_by(lines, column)
            .groupBy("customer_id")
            .agg(most_frequent_value(column).alias(alias))
        )
        report_df = report_df.join(top_values_df, "customer_id", "left")
    return report_df.join(customers, "customer_id").select(
        *UNVALIDATED_REPORT_SCHEMA.names,
        F.greatest("members_loaded", F.to_date("load_dttm")).alias("members_loaded")
    )
