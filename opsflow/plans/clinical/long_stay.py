"""Predict at admission whether an inpatient will stay longer than three days."""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    months_between,
    when,
)

from opsflow.functions.times import parse_date_argument, truncate_to_day, start_of_day
from opsflow.plans.clinical.visits import VISIT_KEYS
from opsflow.storage import materialize_with_count

LONG_STAY_MINUTES = 3 * 24 * 60
DEFAULT_PROBABILITY = 0.5

_CATEGORICAL_FEATURES = ("service", "admission_type")
_FEATURES = (*_CATEGORICAL_FEATURES, "age")
_TYPICAL_AGE = 50
_AGE_SPREAD = 25
_OLDEST_AGE = 120


def predict_long_stays(
    stays_df: DataFrame, split_date: dt.date | str, model_path: str
) -> DataFrame:
    """Train on stays admitted before `split_date` and score those admitted on or after it.

    The model is saved to `model_path`, which must not exist yet, and reloaded for scoring.
    """
    is_before_split = col("admitted_at") < start_of_day(parse_date_argument(split_date))
    is_training = is_before_split & isnotnull("long_stay")
    features_df, training_size = materialize_with_count(
        with_features(stays_df), "stays", is_training
    )
    scoring_df = features_df.filter(~is_before_split)
    if not training_size:
        return scoring_df.select(
            *VISIT_KEYS, "long_stay", lit(DEFAULT_PROBABILITY).alias("probability")
        )
    train(features_df.filter(is_training), training_size).write().save(model_path)
    return score(scoring_df, model_path).select(*VISIT_KEYS, "long_stay", "probability")


def with_features(stays_df: DataFrame) -> DataFrame:
    """Build the features available at admission and the `long_stay` label for completed stays."""
    age_years = floor(
        months_between(truncate_to_day(col("admitted_at")), "birth_date") / 12
    )
    scaled_age = when(
        age_years.between(0, _OLDEST_AGE), (age_years - _TYPICAL_AGE) / _AGE_SPREAD
    )
    return stays_df.select(
        *VISIT_KEYS,
        "admitted_at",
        *_CATEGORICAL_FEATURES,
        scaled_age.otherwise(0.0).alias("age"),
        (col("stay_minutes") > LONG_STAY_MINUTES).alias("long_stay"),
    )


def train(training_df: DataFrame, training_size: int) -> PipelineModel:
    """Fit a logistic regression to `training_size` completed stays.

    Identical examples are aggregated into weighted rows so the optimizer iterates over a small
    table. Feature hashing needs no vocabulary, and unseen categories have no effect.
    """
    label = col("long_stay").cast("double").alias("label")
    weighted_df = training_df.groupBy(*_FEATURES, label).agg(count("*").alias("weight"))
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 14
    )
    # This L2 penalty equals a standard normal prior on each coefficient for any training set size.
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / training_size, standardization=False, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_df)


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Load the saved model and add the predicted `probability` of a long stay."""
    scored_df = PipelineModel.load(model_path).transform(features_df)
    probability = vector_to_array(col("probability"))[1]
    return scored_df.select(*features_df.columns, probability.alias("probability"))
