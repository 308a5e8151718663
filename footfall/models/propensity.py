"""Session conversion propensity, using only the features known at landing time.

The model is a ridge logistic regression on hashed categorical features, so unseen values need no
special handling. It is compared with a baseline, the smoothed conversion rate per device, on a
holdout set. If it beats the baseline, it is refitted on the full training set. Otherwise, the
baseline is used for scoring.
"""

import logging
import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import literal, named_columns
from footfall.scratch import materialize, new_scratch_path
from footfall.sources.layer import Layer
from footfall.star.facts import SESSION_ID
from footfall.star.model import Star, StarSource, open_star
from footfall.star.rollup import roll_up

log = logging.getLogger(__name__)

FEATURES = [
    "device_type",
    "traffic_source_type",
    "utm_source",
    "is_repeat_session",
    "landing_url",
]
HASHED_FEATURES = 4_096
HOLDOUT_CONDITION = f"pmod(xxhash64({SESSION_ID}), 5) = 0"

# The ridge penalty has a term that decays with sample size and a floor that shrinks coefficients
# of very rare values. The regression must beat the baseline by MIN_Z_SCORE standard errors.
PRIOR_PRECISION = 4.0
MIN_PENALTY = 1e-4
MIN_Z_SCORE = 2.0
MIN_PROBABILITY = 1e-12

DEVICE_RATES_TABLE = "device_rates"
SCORES_TABLE = "scores"
LOG_LOSS_TABLE = "log_loss"


def conversion_propensity(
    spark: SparkSession,
    source: StarSource,
    target: str | None = None,
    score_from: date = date(2015, 1, 1),
) -> DataFrame:
    """Train on sessions before ``score_from`` and score the rest, excluding undated sessions.

    The model, the scores and the model and baseline log loss are published to ``target``.
    """
    target = target or new_scratch_path(spark, "propensity")
    sessions = materialize(_select_sessions(open_star(spark, source)), "visits")
    before_cutoff = f"session_date < {literal(score_from)}"
    # Aggregate sessions with identical features and label into one weighted training row.
    training_df = materialize(
        sessions.filter(before_cutoff)
        .groupBy(*FEATURES, "converted", *named_columns(held_out=HOLDOUT_CONDITION))
        .agg(*named_columns(sessions="count(*)")),
        "training",
    )
    layer = Layer(spark, target)
    layer.replace(DEVICE_RATES_TABLE, _compute_device_rates(training_df))

    regression = model_subpath = None
    candidate_model = _fit_regression(
        training_df.filter("NOT held_out"), new_scratch_path(spark, "trial-model")
    )
    if candidate_model is not None and _beats_baseline(candidate_model, training_df):
        model_subpath = f"regression/{uuid.uuid4().hex}"
        regression = _fit_regression(training_df, f"{target}/{model_subpath}")

    layer.replace(
        SCORES_TABLE,
        _score_sessions(sessions.filter(f"NOT {before_cutoff}"), layer, regression),
    )
    loss_aggregates = named_columns(
        sessions="count(*)",
        model=f"avg({_log_loss_sql('probability')})",
        baseline=f"avg({_log_loss_sql('baseline')})",
    )
    layer.replace(LOG_LOSS_TABLE, layer.read(SCORES_TABLE).agg(*loss_aggregates))
    layer.publish(regression=model_subpath)
    log.info(
        "Log loss on the scored sessions: %s",
        layer.read(LOG_LOSS_TABLE).first().asDict(),
    )
    return layer.read(SCORES_TABLE).drop("baseline")


def score_sessions(spark: SparkSession, source: StarSource, model: str) -> DataFrame:
    """Score all sessions with the model that ``conversion_propensity`` published to ``model``."""
    layer = Layer(spark, model)
    model_subpath = layer.notes.get("regression")
    regression = (
        LogisticRegressionModel.load(f"{model}/{model_subpath}")
        if model_subpath
        else None
    )
    return _score_sessions(
        _select_sessions(open_star(spark, source)), layer, regression
    ).drop("baseline")


def _select_sessions(star: Star) -> DataFrame:
    sessions = roll_up(star, ["landing_url", "converted"])
    return sessions.selectExpr(SESSION_ID, "session_date", "converted", *FEATURES)


def _with_features(sessions: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        numFeatures=HASHED_FEATURES,
        outputCol="features",
    )
    return hasher.transform(sessions)


def _with_estimate(
    sessions: DataFrame, regression: LogisticRegressionModel
) -> DataFrame:
    predictions = regression.transform(_with_features(sessions))
    return predictions.select(
        *sessions.columns, vector_to_array("probability")[1].alias("estimate")
    )


def _fit_regression(
    training_df: DataFrame, path: str
) -> LogisticRegressionModel | None:
    """Fit and save the regression, or return None if either class is missing.

    The model is reloaded from ``path``, so it holds no reference to the training data and matches
    what later runs will use.
    """
    class_counts = (
        training_df.groupBy("converted")
        .agg(*named_columns(sessions="sum(sessions)"))
        .collect()
    )
    if len(class_counts) < 2:
        return None
    regression = LogisticRegression(
        weightCol="sessions",
        regParam=MIN_PENALTY
        + PRIOR_PRECISION / sum(row.sessions for row in class_counts),
        standardization=False,
        tol=1e-4,
    )
    labelled_df = _with_features(training_df).withColumn(
        "label", F.expr("double(converted)")
    )
    regression.fit(labelled_df).save(path)
    return LogisticRegressionModel.load(path)


def _beats_baseline(
    regression: LogisticRegressionModel, training_df: DataFrame
) -> bool:
    holdout_df = _with_estimate(training_df.filter("held_out"), regression)
    device_rates = _compute_device_rates(training_df.filter("NOT held_out"))
    loss_reduction = f"({_log_loss_sql('baseline')} - {_log_loss_sql('estimate')})"
    z_score_expr = f"try_divide(sum(sessions * {loss_reduction}), sqrt(sum(sessions * pow({loss_reduction}, 2))))"
    (z_score,) = (
        _with_baseline(holdout_df, device_rates).selectExpr(z_score_expr).first()
    )
    return z_score is not None and z_score >= MIN_Z_SCORE


def _compute_device_rates(training_df: DataFrame) -> DataFrame:
    smoothed_rate = "(sum(if(converted, sessions, 0)) + 1) / (sum(sessions) + 2)"
    return training_df.groupBy("device_type").agg(
        *named_columns(baseline=smoothed_rate)
    )


def _with_baseline(sessions: DataFrame, device_rates: DataFrame) -> DataFrame:
    device_rates = device_rates.withColumnRenamed("device_type", "device")
    return sessions.join(device_rates, F.expr("device_type <=> device"), "left").fillna(
        {"baseline": 0.5}
    )


def _score_sessions(
    sessions: DataFrame, layer: Layer, regression: LogisticRegressionModel | None
) -> DataFrame:
    sessions = _with_baseline(sessions, layer.read(DEVICE_RATES_TABLE))
    probability_expr = "baseline"
    if regression is not None:
        sessions = _with_estimate(sessions, regression)
        probability_expr = (
            f"least(greatest(estimate, {MIN_PROBABILITY}), 1 - {MIN_PROBABILITY})"
        )
    return sessions.selectExpr(
        SESSION_ID, "converted", f"{probability_expr} AS probability", "baseline"
    )


def _log_loss_sql(probability_col: str) -> str:
    return f"(-ln(if(converted, {probability_col}, 1 - {probability_col})))"
