"""Generalised linear models, fitted with MLlib and persisted as a table of weights."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.session import cached
from kilnhouse.sources.parquet import create_literal_df
from kilnhouse.sources.table import Table

WEIGHTS_SCHEMA = schemas.build_schema(term=schemas.TEXT, weight=schemas.DOUBLE)
INTERCEPT = "intercept"


class LinearModel:
    """A linear model over named `features`, each a SQL expression on the input columns.

    Scoring uses only column arithmetic, so it runs within whole-stage codegen.
    """

    def __init__(self, spark: SparkSession, path: str, features: Mapping[str, str]):
        self.features = features
        self.table = Table(spark, path, WEIGHTS_SCHEMA)

    def fit(
        self,
        examples: DataFrame,
        label: str,
        family: str,
        penalty: float,
        weight: str = "1",
    ) -> None:
        """Fit the model and persist its weights. Empty input produces no weights, so every score is 0."""
        feature_exprs = [
            f"double({expression}) AS {name}"
            for name, expression in self.features.items()
        ]
        assembled = VectorAssembler(
            inputCols=list(self.features), outputCol="features"
        ).transform(
            examples.selectExpr(
                f"double({label}) AS label",
                f"double({weight}) AS weight",
                *feature_exprs,
            )
        )
        weights = {}
        with cached(assembled.select("label", "weight", "features")) as training_data:
            if not training_data.isEmpty():
                regression = GeneralizedLinearRegression(
                    family=family, regParam=penalty, tol=1e-3, weightCol="weight"
                )
                model = regression.fit(training_data)
                weights = dict(
                    zip(self.features, model.coefficients.tolist(), strict=True)
                )
                weights[INTERCEPT] = model.intercept
        self.table.write(
            create_literal_df(self.table.spark, WEIGHTS_SCHEMA, weights.items())
        )

    def score(self) -> Column:
        """Return the linear predictor from the persisted weights, without applying the inverse link function."""
        if not self.table.exists():
            raise FileNotFoundError(f"no model has been trained at {self.table.path}")
        term_exprs = {INTERCEPT: "1", **self.features}
        weighted_terms = [
            f"{weight!r}D * double({term_exprs[term]})"
            for term, weight in self.table.read().collect()
        ]
        return F.expr(" + ".join(["0D", *weighted_terms]))
