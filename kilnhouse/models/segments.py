"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.functions.money import total
from kilnhouse.plans.star import read_product_orders
from kilnhouse.session import materialize, run_concurrently, create_session_folder
from kilnhouse.sources.parquet import create_literal_df
from kilnhouse.sources.table import Table

NUM_SEGMENTS = 5
RFM_FEATURES = ("recency_days", "count_order", "customer_money")
# k-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITS = 3

SCALING_SCHEMA = schemas.build_schema(
    measure=schemas.TEXT, mean=schemas.DOUBLE, deviation=schemas.DOUBLE
)
CENTROIDS_SCHEMA = schemas.build_schema(
    segment=schemas.INT, **dict.fromkeys(RFM_FEATURES, schemas.DOUBLE)
)


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency (in days before the latest order overall), order count and total spend."""
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.max("order_created_date").alias("last_order"),
            F.count("*").alias("count_order"),
            total().alias("customer_money"),
        )
    )
    recency = F.datediff(customers.select(F.max("last_order")).scalar(), "last_order")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *RFM_FEATURES
    )


class SegmentModel:
    """K-means model persisted as RFM scaling parameters and centroids in the scaled feature space."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.scaling = Table(spark, f"{path}/scaling", SCALING_SCHEMA)
        self.centres = Table(spark, f"{path}/centres", CENTROIDS_SCHEMA)

    def train(self, customers: DataFrame) -> None:
        """Fit k-means on standardised log features and persist the scaling parameters and centroids."""
        stats_exprs = (
            f"struct('{name}', avg({_log_transform_expr(name)}), stddev_pop({_log_transform_expr(name)}))"
            for name in RFM_FEATURES
        )
        count, *scaling = customers.selectExpr("count(*)", *stats_exprs).first()
        centroids = []
        if count:
            scaled_features = F.array(
                *(F.expr(_standardize_expr(row)) for row in scaling)
            )
            training_df = customers.select(
                array_to_vector(scaled_features).alias("features")
            )
            estimators = (
                KMeans(k=NUM_SEGMENTS, seed=seed, tol=0.02, solver="row")
                for seed in range(NUM_INITS)
            )
            fit_jobs = (partial(estimator.fit, training_df) for estimator in estimators)
            best_model = min(
                run_concurrently(self.spark, *fit_jobs),
                key=lambda model: model.summary.trainingCost,
            )
            centroids = sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            )
        self.scaling.write(create_literal_df(self.spark, SCALING_SCHEMA, scaling))
        centroid_rows = (
            (segment, *centroid) for segment, centroid in enumerate(centroids)
        )
        self.centres.write(
            create_literal_df(self.spark, CENTROIDS_SCHEMA, centroid_rows)
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Assign each customer the `segment` of the nearest centroid. Segment 0 has the most recent orders."""
        feature_exprs = {
            row.measure: _standardize_expr(row) for row in self.scaling.read().collect()
        }
        distances = (
            " + ".join(
                f"pow({feature_exprs[name]} - ({centroid[name]!r}D), 2)"
                for name in RFM_FEATURES
            )
            for centroid in sorted(self.centres.read().collect())
        )
        return customers.withColumn(
            "distances", F.array(*map(F.expr, distances)).cast("array<double>")
        ).selectExpr(
            *customers.columns,
            "int(array_position(distances, array_min(distances))) - 1 AS segment",
        )


def customer_segments(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Train the segmentation model and return each customer's RFM features and segment."""
    customers = compute_rfm_features(read_product_orders(spark, data_dir))
    model = SegmentModel(spark, keep_in or create_session_folder(spark, "segments"))
    model.train(customers)
    return model.score(customers)


def _log_transform_expr(measure: str) -> str:
    return f"log1p(greatest(double({measure}), 0D))"


def _standardize_expr(scaling: Row) -> str:
    feature, mean, stddev = scaling
    return (
        f"({_log_transform_expr(feature)} - {mean!r}D) / {stddev!r}D"
        if stddev
        else "0D"
    )
