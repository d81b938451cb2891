"""Linear models that are trained with MLlib and applied as plain column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.sources.stored_table import StoredTable


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column. The default model always predicts 0."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the prediction from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.prediction()))

    def save(self, table: StoredTable) -> None:
        """Overwrite the table with this model."""
        names = F.lit(list(self.weights)).cast("array<string>")
        weights = F.lit(list(self.weights.values())).cast("array<double>")
        table.replace_all(
            table.spark.range(1, numPartitions=1).select(
                F.lit(self.intercept).alias("intercept"),
                F.map_from_arrays(names, weights).alias("weights"),
            )
        )

    @classmethod
    def load(cls, table: StoredTable) -> "LinearModel":
        """Load the model last saved to the table."""
        return cls(**table.read().first().asDict())


def fit_classifier(
    df: DataFrame, feature_cols: Sequence[str], penalty: float
) -> LinearModel:
    """Fit logistic regression on a boolean `label`. Probabilities are 0.5 if a class is absent."""
    if df.select("label").distinct().count() < 2:
        return LinearModel()
    return _fit(LogisticRegression(regParam=penalty), df, feature_cols)


def fit_regression(
    df: DataFrame, feature_cols: Sequence[str], penalty: float
) -> LinearModel:
    """Fit ridge regression without an intercept on a numeric `label`, solved in one pass."""
    if not df.agg(F.max("label") > F.min("label")).first()[0]:
        return LinearModel()
    estimator = LinearRegression(regParam=penalty, fitIntercept=False, solver="normal")
    return _fit(estimator, df, feature_cols)


def _fit(estimator, df: DataFrame, feature_cols: Sequence[str]) -> LinearModel:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    train_df = assembler.transform(df).select("features", F.col("label").cast("double"))
    model = estimator.fit(train_df)
    return LinearModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )
