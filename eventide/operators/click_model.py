"""How likely an impression is clicked, learned from the joined ad log."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_US = 24 * 3600 * 1_000_000
FEATURES = ["campaign_id", "zone_id", "hour"]
WEIGHTS = "feature string, value int, weight double"


def with_hour(log: DataFrame) -> DataFrame:
    """The log with the UTC hour of day of each impression."""
    return log.withColumn("hour", F.expr("CAST(pmod(ts_us, 86400000000) DIV 3600000000 AS INT)"))


def newest_days(log: DataFrame, days: int = 7) -> int | None:
    """Where the newest ``days`` UTC days of the log begin, in microseconds."""
    newest = log.agg(F.max("ts_us")).first()[0]
    return None if newest is None else (newest // DAY_US - days + 1) * DAY_US


def click_weights(log: DataFrame, penalty: float = 5.0) -> DataFrame | None:
    """Weights of a logistic regression on campaign, zone and hour of day.

    They minimise the log loss over all rows plus ``penalty`` times the sum of
    their squares; the intercept, a row without a value, is free.  The model is
    fitted on counts per combination of values, so its cost does not grow with
    the log.  None if the log is empty.
    """
    spark = log.sparkSession
    counts = (with_hour(log).groupBy(*FEATURES, F.col("clicked").cast("double").alias("label"))
              .agg(F.count(F.lit(1)).cast("double").alias("n"))).persist()
    try:
        rows, clicked = counts.agg(F.sum("n"), F.sum(F.col("n") * F.col("label"))).first()
        if not rows:
            return None
        if clicked in (0, rows):
            return spark.createDataFrame([("intercept", None, math.inf if clicked else -math.inf)], WEIGHTS)
        numbers, flags = ([f"{f}_{s}" for f in FEATURES] for s in ("number", "flags"))
        # The fitter averages the loss over the rows and halves the squares.
        fit = LogisticRegression(weightCol="n", standardization=False, regParam=2 * penalty / rows, tol=1e-14, maxIter=1000)
        model = Pipeline(stages=[
            StringIndexer(inputCols=FEATURES, outputCols=numbers),
            OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=flags, outputCol="features"), fit]).fit(counts)
    finally:
        counts.unpersist()
    values = [(f, int(v)) for f, labels in zip(FEATURES, model.stages[0].labelsArray) for v in labels]
    fitted = model.stages[-1]
    weights = [(f, v, float(w)) for (f, v), w in zip(values, fitted.coefficients.toArray())]
    return spark.createDataFrame([*weights, ("intercept", None, float(fitted.intercept))], WEIGHTS)


def click_probabilities(log: DataFrame, weights: DataFrame) -> DataFrame:
    """The predicted probability of a click for each row; unknown values weigh nothing."""
    intercept = weights.where("feature = 'intercept'").first().weight
    rows = with_hour(log).withColumn("score", F.lit(intercept))
    for feature in FEATURES:
        known = weights.where(F.col("feature") == feature).select(F.col("value").alias(feature), "weight")
        rows = rows.join(known, feature, "left").withColumn("score", F.col("score") + F.coalesce("weight", F.lit(0.0))).drop("weight")
    return rows.select("ts_us", "random_id", "clicked", (1 / (1 + F.exp(-F.col("score")))).alias("click_probability"))
