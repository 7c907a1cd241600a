"""Predict the SLA breach risk and resolution time of logged breaks."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    exp,
    floor,
    greatest,
    lit,
    log,
    lower,
    trim,
    weekday,
)

from tieout import labels
from tieout.models.linear import fit_mean, fit_probability, predicted_probability

_DETECTION_FEATURES = [
    "break_type",
    "priority",
    "hour",
    "weekday",
    "priority_and_shift",
]
_ASSIGNED_FEATURES = [*_DETECTION_FEATURES, "owner"]

# Added to the hours before the log transform, to avoid log(0) for breaks that are resolved immediately.
_HOURS_OFFSET = 0.25


def _with_features(log_df: DataFrame) -> DataFrame:
    hour = F.hour("detected_at")
    return log_df.withColumns(
        {
            "hour": hour,
            "weekday": weekday("detected_at"),
            # Interaction feature: an overnight wait exhausts a short SLA but barely affects a long one.
            "priority_and_shift": concat_ws("@", "priority", floor(hour / 4)),
            "owner": lower(trim("resolved_by")),
        }
    )


def train_breach_risk(sla_df: DataFrame) -> PipelineModel:
    """Train an SLA breach model on the log rows whose ``sla_status`` is met or breached."""
    labelled_df = sla_df.filter(col("sla_status").isin(labels.MET, labels.BREACHED))
    return fit_probability(
        _with_features(labelled_df),
        _DETECTION_FEATURES,
        col("sla_status") == labels.BREACHED,
    )


def score_breach_risk(model: PipelineModel, log_df: DataFrame) -> DataFrame:
    """Add a ``breach_risk`` column with each log row's predicted SLA breach probability."""
    return model.transform(_with_features(log_df)).select(
        *log_df.columns, predicted_probability().alias("breach_risk")
    )


def train_hours(durations_df: DataFrame) -> PipelineModel:
    """Train a resolution time model on log rows with ``actual_hours``.

    Durations are long-tailed. Fitting on the log scale targets the median, which keeps absolute error low.
    """
    return fit_mean(
        _with_features(durations_df),
        _ASSIGNED_FEATURES,
        log(col("actual_hours") + _HOURS_OFFSET),
    )


def score_hours(model: PipelineModel, log_df: DataFrame) -> DataFrame:
    """Add a non-negative ``predicted_hours`` column with each log row's predicted resolution time."""
    hours = greatest(exp("prediction") - _HOURS_OFFSET, lit(0.0))
    return model.transform(_with_features(log_df)).select(
        *log_df.columns, hours.alias("predicted_hours")
    )
