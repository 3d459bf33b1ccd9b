"""Shared logistic regression classifier and features for the risk and propensity scores."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import SECONDS_PER_DAY, floor_div, utc_hour_of_day
from shopsignal.session import materialize

log = logging.getLogger(__name__)

NIGHT_END_HOUR = 6
MAX_ITERATIONS = 200


def get_holdout_day(events: DataFrame) -> int:
    """Return the holdout day: the last UTC day with an event, in days since the epoch."""
    return events.agg(F.max(floor_div("event_time", SECONDS_PER_DAY))).first()[0] or 0


def is_night(epoch_seconds: Column | str) -> Column:
    return utc_hour_of_day(epoch_seconds) < NIGHT_END_HOUR


def time_of_day_features(epoch_seconds: str) -> list[Column]:
    angle = F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) * (
        2 * math.pi / SECONDS_PER_DAY
    )
    fourier_terms = [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (F.sin, F.cos)
    ]
    return [is_night(epoch_seconds), *fourier_terms]


def fit_and_score(
    examples: DataFrame, features: Sequence[Column], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Fit a logistic regression and predict the ``probability`` that each example's label is 1.

    Trains only on examples that have a ``label`` and are not ``held_out``. If the training set is
    empty or has a single class, every example gets the smoothed base rate. Returns
    ``passthrough_cols``, followed by ``held_out``, ``label`` and ``probability``.
    """
    feature_array = F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in features)
    )
    dataset = materialize(
        examples.select(
            *passthrough_cols, "held_out", "label", feature_array.alias("features")
        )
    )
    training = dataset.filter(~F.col("held_out") & F.col("label").isNotNull())
    training_count, positive_count = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < positive_count < training_count:
        estimator = LogisticRegression(regParam=0.01, tol=1e-4, maxIter=MAX_ITERATIONS)
        model = estimator.fit(
            training.select("label", array_to_vector("features").alias("features"))
        )
        if model.summary.totalIterations >= MAX_ITERATIONS:
            log.warning(
                "the classifier had not converged after %d iterations", MAX_ITERATIONS
            )
        terms = (
            F.col("features")[i] * float(coef)
            for i, coef in enumerate(model.coefficients.toArray())
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    else:
        probability = F.lit((positive_count + 1) / (training_count + 2))
    return dataset.withColumn("probability", probability).drop("features")
