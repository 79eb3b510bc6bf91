"""Predict a product's category from its name and description using naive Bayes.

The model is stored as count tables and scored with a join, so the vocabulary is never truncated.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import PRODUCT
from kilnhouse.functions.dates import timestamp_ntz_literal
from kilnhouse.operators.relations import lookup
from kilnhouse.session import create_session_folder
from kilnhouse.sources.parquet import read_table
from kilnhouse.sources.table import Table

CUTOFF = datetime(2024, 1, 1)
# Names get extra weight because they identify the product, while descriptions are mostly boilerplate.
NAME_WEIGHT = 4

# Each word also has a rollup row with a null type, holding its total count across all types.
WORD_COUNTS_SCHEMA = schemas.build_schema(
    word=schemas.TEXT, product_type=schemas.TEXT, count=schemas.BIGINT
)
TYPE_COUNTS_SCHEMA = schemas.build_schema(
    product_type=schemas.TEXT, products=schemas.BIGINT, smoothed_words=schemas.BIGINT
)


class ProductTypeModel:
    """Naive Bayes classifier, persisted as word counts and class totals per product type."""

    def __init__(self, spark: SparkSession, path: str):
        self.words = Table(spark, f"{path}/words", WORD_COUNTS_SCHEMA)
        self.types = Table(spark, f"{path}/types", TYPE_COUNTS_SCHEMA)

    def train(self, products: DataFrame) -> None:
        """Train on the products with a non-null `product_type`."""
        examples = _tokenize_products(products.filter(F.isnotnull("product_type")))
        occurrences = examples.select(F.explode("words").alias("word"), "product_type")
        self.words.write(
            occurrences.rollup("word", "product_type")
            .count()
            .filter(F.isnotnull("word"))
        )
        vocab_size = self.words.read().filter(F.isnull("product_type")).count()
        agg_exprs = F.count("*").alias("products"), (
            F.sum(F.size("words")) + vocab_size + 1
        ).alias("smoothed_words")
        self.types.write(examples.groupBy("product_type").agg(*agg_exprs))

    def score(self, products: DataFrame) -> DataFrame:
        """Add `predicted_type`, which is null if the training set was empty. Product ids must be unique."""
        if not self.types.exists():
            raise FileNotFoundError(f"no model has been trained at {self.types.path}")
        words = _tokenize_products(products).select(
            "product_id", F.explode("words").alias("word")
        )
        # Decimal sums are order-independent, so identical texts get identical scores.
        type_weights = (
            lookup(words, self.words.read(), ["word"])
            .groupBy("product_id", "product_type")
            .agg(
                F.count("*").alias("known"),
                F.expr("sum(CAST(log1p(count) AS decimal(8, 6))) AS weight"),
            )
            .groupBy("product_id")
            .agg(
                F.max("known").alias("known"),
                F.expr(
                    "collect_list(struct(product_type, weight)) FILTER (WHERE product_type IS NOT NULL) AS weights"
                ),
            )
        )
        neg_log_prob = """zeroifnull(known) * ln(each.smoothed_words) - ln(each.products)
                      - zeroifnull(map_from_entries(weights)[each.product_type])"""
        return (
            products.join(type_weights, "product_id", "left")
            .withColumn(
                "types",
                self.types.read().select(F.collect_list(F.struct("*"))).scalar(),
            )
            .selectExpr(
                *products.columns,
                f"array_min(transform(types, each -> ({neg_log_prob}, each.product_type))).product_type AS predicted_type",
            )
        )


def product_type_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Train on labelled products loaded before the cutoff; return stored and predicted types for all others."""
    products = read_table(spark, data_dir, PRODUCT.table)
    is_training_row = F.isnotnull("product_type") & (
        F.col("load_dttm") < timestamp_ntz_literal(cutoff)
    )
    model = ProductTypeModel(
        spark, keep_in or create_session_folder(spark, "product-type")
    )
    model.train(products.filter(is_training_row))
    return model.score(products.filter(~is_training_row)).select(
        "product_id", "product_type", "predicted_type"
    )


def _tokenize_products(products: DataFrame) -> DataFrame:
    """Tokenize name and description into lowercase `words`. Only letters are kept, as SKU numbers carry no signal."""
    text = F.lower(
        F.concat_ws(" ", *["product_name"] * NAME_WEIGHT, "product_description")
    )
    return products.withColumn(
        "words", F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0)
    )
