"""MLlib regression helpers, with fallbacks for insufficient training data."""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGULARISATION = 1e-3


def feature_array(features: Iterable[Column]) -> Column:
    """Build the ``features`` array column for the estimators, replacing nulls with 0."""
    return F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in features)
    ).alias("features")


def smoothed_mean(
    total: Column, count: Column, prior: Column | float, prior_weight: float
) -> Column:
    """Return the mean smoothed towards ``prior``, which counts as ``prior_weight`` observations."""
    return (F.zeroifnull(total) + prior * prior_weight) / (
        F.zeroifnull(count) + prior_weight
    )


def with_probability(
    train_df: DataFrame, scoring_df: DataFrame, label_col: str
) -> DataFrame:
    """Add the ``probability`` of a boolean label, using logistic regression on ``features``.

    Falls back to the Laplace-smoothed positive rate if the training data does not contain both classes.
    """
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            "probability", F.lit((positive_count + 1) / (row_count + 2))
        )
    model = LogisticRegression(maxIter=25, tol=1e-4, regParam=REGULARISATION).fit(
        _to_training_data(train_df, label_col)
    )
    return scoring_df.withColumn("probability", 1 / (1 + F.exp(-_linear_score(model))))


def with_prediction(
    train_df: DataFrame, scoring_df: DataFrame, label_col: str
) -> DataFrame:
    """Add the ``prediction`` of a numeric label, using ridge regression on ``features``.

    Falls back to the label's value if it is constant in the training data, or to 0 if there is no training data.
    """
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        return scoring_df.withColumn("prediction", F.lit(min_label or 0.0))
    model = LinearRegression(solver="normal", regParam=REGULARISATION).fit(
        _to_training_data(train_df, label_col)
    )
    return scoring_df.withColumn("prediction", _linear_score(model))


def _to_training_data(train_df: DataFrame, label_col: str) -> DataFrame:
    return train_df.select(
        array_to_vector("features").alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )


def _linear_score(model: LogisticRegressionModel | LinearRegressionModel) -> Column:
    """Build the model's linear predictor as a column expression, so that scoring benefits from codegen."""
    terms = [
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return sum(terms, F.lit(model.intercept))
