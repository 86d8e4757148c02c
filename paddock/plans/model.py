"""Predicting a driver's finishing position from the grid, qualifying and recent form.

Features per result: starting grid (and whether the car started from the pit
lane), qualifying position and the gap of the best qualifying time to the
race's best, and recent form as the driver's and the team's mean finishing
place in the previous season. Form comes from per-(driver, season) aggregates
joined on the season before, not from a window over a driver's whole career, so
no task ever holds one driver's history. The model is a Spark ML linear
regression trained on earlier seasons and judged on later ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.reports import qualifying_best_times

FEATURES = ["grid_slot", "pit_lane_start", "quali_position", "quali_gap", "driver_form", "team_form"]


def _season_form(rows: DataFrame, key: str, name: str) -> DataFrame:
    form = rows.groupBy(key, "race_year").agg(F.avg("position_order").alias(name))
    return form.select(key, (F.col("race_year") + 1).alias("race_year"), name)


def features(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """One row per result with a finishing place: label ``position_order`` and the feature columns."""
    rows = results.where(
        F.col("position_order").isNotNull() & F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()
    ).join(races.select("race_id", "race_year"), "race_id")
    quali = qualifying_best_times(qualifying).groupBy("race_id", "driver_id").agg(
        F.min("position").alias("quali_position"), F.min("best_ms").alias("best_ms")
    )
    pole = quali.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    q = quali.join(pole, "race_id").select(
        "race_id", "driver_id", "quali_position", (F.col("best_ms") / F.col("pole_ms") - 1.0).alias("quali_gap")
    )
    return (
        rows.join(q, ["race_id", "driver_id"], "left")
        .join(_season_form(rows, "driver_id", "driver_form"), ["driver_id", "race_year"], "left")
        .join(_season_form(rows, "constructor_id", "team_form"), ["constructor_id", "race_year"], "left")
        .select(
            "result_id", "race_id", "driver_id", "race_year",
            F.col("position_order").cast("double").alias("label"),
            F.when(F.col("grid") > 0, F.col("grid")).cast("double").alias("grid_slot"),
            (F.col("grid") == 0).cast("double").alias("pit_lane_start"),
            F.col("quali_position").cast("double").alias("quali_position"),
            F.col("quali_gap").cast("double").alias("quali_gap"),
            F.col("driver_form").cast("double").alias("driver_form"),
            F.col("team_form").cast("double").alias("team_form"),
        )
    )


def train_and_predict(data: DataFrame, first_test_season: int) -> tuple[DataFrame, dict]:
    """Fit on seasons before ``first_test_season``; predict the rest. Returns predictions and test metrics."""
    train = data.where(F.col("race_year") < first_test_season)
    test = data.where(F.col("race_year") >= first_test_season)
    imputed = [f"{c}_filled" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ])
    model = pipeline.fit(train)
    predicted = model.transform(test).select(
        "result_id", "race_id", "driver_id", "race_year",
        F.col("label").cast("int").alias("position_order"),
        F.col("prediction").alias("predicted_position"),
    )
    evaluator = RegressionEvaluator(labelCol="position_order", predictionCol="predicted_position")
    metrics = {
        "rmse": evaluator.evaluate(predicted, {evaluator.metricName: "rmse"}),
        "mae": evaluator.evaluate(predicted, {evaluator.metricName: "mae"}),
    }
    return predicted, metrics
