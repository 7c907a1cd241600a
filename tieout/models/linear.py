"""Linear models over categorical features.

Features are hashed, so there is no vocabulary to collect and unseen values carry no weight. Examples with identical
features are pre-aggregated into one weighted row, so the cost of an optimiser iteration does not grow with the data.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tieout.plans.frames import create_literal_df, union_all
from tieout.plans.lineage import checkpoint_to_storage

_NUM_FEATURES = 2**15

# Shrinks the coefficients of rare values towards zero, with a strength of roughly this many examples.
_REGULARIZATION = 3.0

_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 40,
    "tol": 1e-5,
}


def _fit(
    weighted_df: DataFrame, feature_cols: Sequence[str], estimator: Estimator
) -> PipelineModel:
    """Fit on ``weighted_df``, adding featureless low-weight rows labelled 0 and 1 so that a solution always exists."""
    prior_df = create_literal_df(
        weighted_df.sparkSession,
        [(0.0, 0.5), (1.0, 0.5)],
        "label double, weight double",
    )
    training_df = checkpoint_to_storage(union_all([weighted_df, prior_df]))
    estimator.setRegParam(_REGULARIZATION / training_df.agg(F.sum("weight")).first()[0])
    hasher = FeatureHasher(numFeatures=_NUM_FEATURES, outputCol="features")
    return Pipeline(
        stages=[
            hasher.setInputCols(list(feature_cols)).setCategoricalCols(
                list(feature_cols)
            ),
            estimator,
        ]
    ).fit(training_df)


def _weight() -> Column:
    return count("*").cast("double").alias("weight")


def fit_probability(
    examples_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a logistic regression that predicts the probability that ``label`` is true."""
    weighted_df = examples_df.groupBy(
        *feature_cols, label.cast("double").alias("label")
    ).agg(_weight())
    return _fit(weighted_df, feature_cols, LogisticRegression(**_SOLVER_PARAMS))


def fit_mean(
    examples_df: DataFrame, feature_cols: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a least-squares regression that predicts ``label``."""
    weighted_df = examples_df.groupBy(*feature_cols).agg(
        avg(label).alias("label"), _weight()
    )
    return _fit(
        weighted_df, feature_cols, LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS)
    )


def predicted_probability() -> Column:
    """Extract the positive-class probability from rows transformed by a ``fit_probability`` model."""
    return vector_to_array(col("probability"))[1]
