"""Predict order completion time in days.

Log duration is modelled as a global mean plus additive category, craftsman and product effects.
Each effect is the mean residual of the preceding levels, shrunk towards zero when there are few
orders. The model is stored as tables, so it scales to any number of dimension members, and an
unseen member contributes no effect.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import ORDER, PRODUCT
from kilnhouse.functions.dates import completion_days
from kilnhouse.plans.star import Star
from kilnhouse.session import create_session_folder, written
from kilnhouse.sources.table import Table

CUTOFF = date(2024, 7, 1)
# Prior weight per level, in fitting order. Each effect is estimated as if its member had this
# many additional orders with zero residual.
PRIOR_ORDERS = {"product_type": 5, "craftsman_id": 2, "product_id": 20}
EFFECT_SCHEMA = schemas.build_schema(effect=schemas.DOUBLE)


class CompletionModel:
    """Additive model of log duration, persisted as a global mean and one effects table per level."""

    def __init__(self, spark: SparkSession, path: str):
        self.overall = Table(spark, f"{path}/overall", EFFECT_SCHEMA)
        self.effects = {
            level: Table(
                spark,
                f"{path}/{level}",
                schemas.build_schema([schemas.STAGED[level]], EFFECT_SCHEMA),
            )
            for level in PRIOR_ORDERS
        }

    def train(self, star: Star, cutoff: date) -> None:
        """Train on orders completed before `cutoff`. They are scanned once and aggregated before any join."""
        days = completion_days()
        aggregated = (
            star.facts.filter((days >= 0) & (F.col("order_completion_date") < cutoff))
            .groupBy("craftsman_id", "product_id")
            .agg(F.count("*").alias("orders"), F.sum(F.log1p(days)).alias("log_days"))
            .join(star[PRODUCT].select("product_id", "product_type"), "product_id")
        )
        with written(aggregated, "training") as totals:
            self.overall.write(
                totals.selectExpr("zeroifnull(sum(log_days) / sum(orders)) AS effect")
            )
            predictions = self._start(totals)
            for level, table in self.effects.items():
                effect_expr = f"sum(log_days - orders * expected) / (sum(orders) + {PRIOR_ORDERS[level]}) AS effect"
                table.write(predictions.groupBy(level).agg(F.expr(effect_expr)))
                predictions = self._add_effect(predictions, level)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `predicted_days`, based only on the order's category, craftsman and product."""
        if not self.overall.exists():
            raise FileNotFoundError(f"no model has been trained at {self.overall.path}")
        predictions = reduce(self._add_effect, self.effects, self._start(orders))
        return predictions.selectExpr(
            *orders.columns, "greatest(expm1(expected), 0) AS predicted_days"
        )

    def _start(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("expected", F.lit(self.overall.read().first().effect))

    def _add_effect(self, rows: DataFrame, level: str) -> DataFrame:
        joined = rows.join(self.effects[level].read(), level, "left")
        return joined.withColumn(
            "expected", F.expr("expected + zeroifnull(effect)")
        ).drop("effect")


def completion_days_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Train on orders completed before the cutoff; return predicted and actual days for orders created since."""
    star = Star.read(spark, data_dir, (ORDER, PRODUCT))
    model = CompletionModel(
        spark, keep_in or create_session_folder(spark, "completion-model")
    )
    model.train(star, cutoff)
    days = completion_days()
    predictions = model.score(
        star.joined(PRODUCT).filter(F.col("order_created_date") >= cutoff)
    )
    return predictions.select(
        "order_id", F.when(days >= 0, days).alias("actual_days"), "predicted_days"
    )
