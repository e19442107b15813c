"""Linear models over named columns, with fallbacks for empty or very small training sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Features:
    """The numeric and categorical input columns of a model.

    Categorical columns are one-hot encoded, so each value seen in training, including null, gets
    its own coefficient. Unseen values contribute nothing to the prediction.
    """

    numbers: Sequence[str] = ()
    categories: Sequence[str] = ()

    def before(self, estimator: Estimator) -> Pipeline:
        """Build a pipeline that assembles the ``features`` vector and then runs ``estimator``."""
        text_cols, index_cols, one_hot_cols = (
            [f"_{step}_{name}" for name in self.categories]
            for step in ("text", "number", "flags")
        )
        json_exprs = [
            f"to_json(array(`{name}`)) AS `_text_{name}`" for name in self.categories
        ]
        encoding_stages = [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(json_exprs)} FROM __THIS__"
            ),
            StringIndexer(
                inputCols=text_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        ]
        assembler = VectorAssembler(
            inputCols=[*self.numbers, *one_hot_cols], outputCol="features"
        )
        return Pipeline(
            stages=[*(encoding_stages if self.categories else []), assembler, estimator]
        )


def fit_predict_regression(
    train_df: DataFrame, scoring_df: DataFrame, features: Features, ridge: float
) -> DataFrame:
    """Fit a ridge regression using ``label`` and ``weight``; add ``prediction`` to ``scoring_df``.

    If the label is constant, that value is predicted. If there are no labels, the prediction is 0.
    """
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_df.withColumn("prediction", F.lit(min_label or 0.0))
    # The normal equations are quadratic in the feature count, and category cardinality is unbounded.
    solver = "l-bfgs" if features.categories else "normal"
    estimator = LinearRegression(solver=solver, weightCol="weight", regParam=ridge)
    model = features.before(estimator).fit(train_df)
    return model.transform(scoring_df).select(*scoring_df.columns, "prediction")


def fit_predict_classification(
    train_df: DataFrame, scoring_df: DataFrame, features: Features, ridge: float
) -> DataFrame:
    """Fit a logistic regression and add the ``probability`` of ``label`` 1 to ``scoring_df``.

    If either class is missing from ``train_df``, fall back to the Laplace-smoothed positive rate.
    """
    n_rows, n_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positives in (0, n_rows):
        return scoring_df.withColumn(
            "probability", F.lit((n_positives + 1) / (n_rows + 2))
        )
    model = features.before(LogisticRegression(regParam=ridge, tol=1e-4)).fit(train_df)
    predictions = model.transform(scoring_df)
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )
