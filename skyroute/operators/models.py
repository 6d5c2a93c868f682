"""Learned models over cleaned legs, trained with Spark ML.

Training rows are pre-aggregated: legs sharing every feature value collapse into one weighted row,
so the optimiser's passes scale with the number of distinct feature combinations, not with the
number of legs. Training tables are checkpointed once so that these passes read them from storage.
The fitted coefficients are the only thing that reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from . import movements
from .filters import flown

RISK_FEATURES = ["op_carrier", "fl_month", "origin", "dest"]


def _encoder(categorical: list[str], numeric: list[str] = ()) -> list:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                        outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + list(numeric), outputCol="features")
    return [*idx, ohe, asm]


def _fit_to_end(learner, rows: DataFrame):
    """The learner's model once its optimiser stops by itself; its step limit is raised until it does."""
    while True:
        model = learner.fit(rows)
        if model.summary.totalIterations < learner.getMaxIter():
            return model
        learner.setMaxIter(4 * learner.getMaxIter())


def _risk_frame(flights: DataFrame) -> DataFrame:
    return flights.select(
        F.col("OP_CARRIER").alias("op_carrier"),
        F.month("FL_DATE").cast("string").alias("fl_month"),
        F.col("ORIGIN").alias("origin"),
        F.col("DEST").alias("dest"),
        F.col("CANCELLED").cast("double").alias("label"),
    )


def cancellation_risk_scores(flights: DataFrame, reg_param: float = 1e-4) -> DataFrame:
    """Per (op_carrier, fl_month, origin): legs and the predicted cancellation probability.

    A logistic regression on one-hot carrier, month, origin and destination is fitted to the
    legs, with identical legs merged into weighted rows; a group's probability is the
    leg-weighted mean prediction of its legs. The intercept is not penalised, so the mean
    prediction matches the observed cancellation share on the training legs.
    """
    grouped = _risk_frame(flights).groupBy(*RISK_FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    # One row per feature combination and label: small, and read by every optimiser pass.
    config.ensure_checkpoint_dir(flights.sparkSession)
    grouped = grouped.checkpoint(eager=True)
    if grouped.isEmpty():
        return grouped.selectExpr("op_carrier", "cast(fl_month as int) fl_month", "origin", "cast(weight as long) legs", "label p_cancel")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=reg_param, maxIter=200)
    encoded = Pipeline(stages=_encoder(RISK_FEATURES)).fit(grouped).transform(grouped)
    scored = _fit_to_end(lr, encoded).transform(encoded).withColumn("p", vector_to_array("probability")[1])
    return (
        scored.groupBy("op_carrier", F.col("fl_month").cast("int").alias("fl_month"), "origin")
        .agg(F.sum("weight").cast("long").alias("legs"),
             (F.sum(F.col("p") * F.col("weight")) / F.sum("weight")).alias("p_cancel"))
    )


DELAY_CATEGORICAL = ["op_carrier", "origin", "dest", "fl_month", "fl_weekday"]
DELAY_NUMERIC = ["distance", "distance_missing"]


def delay_features(engineered: DataFrame) -> DataFrame:
    """Flown legs with a known arrival delay, their model features and a stable split.

    A fifth of the legs are 'test'; of the others, a fifth validate the choice of a model.
    """
    legs = flown(engineered).where(F.col("ARR_DELAY").isNotNull())
    leg_hash = F.xxhash64("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "LOAD_TS")
    return legs.select(
        "FL_DATE", "OP_CARRIER_FL_NUM", "round_trip_id", "LOAD_TS",
        F.col("OP_CARRIER").alias("op_carrier"), F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"),
        F.month("FL_DATE").cast("string").alias("fl_month"),
        F.dayofweek("FL_DATE").cast("string").alias("fl_weekday"),
        F.coalesce(F.col("DISTANCE"), F.lit(0.0)).alias("distance"),
        F.col("DISTANCE").isNull().cast("double").alias("distance_missing"),
        F.col("ARR_DELAY").alias("arr_delay"),
        F.when(F.pmod(leg_hash, F.lit(5)) == 0, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        (F.pmod(F.shiftright(leg_hash, 8), F.lit(5)) == 0).alias("validates"),
    )


def arrival_delay_model(engineered: DataFrame, reg_params: tuple[float, ...] = (0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Every flown leg with a known delay, its split and the predicted arrival delay in minutes.

    A ridge linear regression on one-hot carrier, origin, destination, month and weekday plus
    distance, fitted on the 'train' split only. Legs with equal features enter as one row with their
    mean delay and their number as its weight, which has the same solution as fitting single legs.
    The ridge strength is chosen among ``reg_params`` by the error on a validation part of the training
    legs, so weak features shrink toward the mean delay instead of overfitting; the 'test' legs
    measure held-out error. Without training legs every prediction is 0.
    """
    legs = delay_features(engineered)
    features = [*DELAY_CATEGORICAL, *DELAY_NUMERIC]
    grouped = legs.where(F.col("split") == "train").groupBy(*features, "validates").agg(
        F.avg("arr_delay").alias("arr_delay"), F.count(F.lit(1)).cast("double").alias("weight"))
    config.ensure_checkpoint_dir(engineered.sparkSession)
    grouped = grouped.checkpoint(eager=True)
    result = ["FL_DATE", "op_carrier", "OP_CARRIER_FL_NUM", "origin", "dest", "round_trip_id", "LOAD_TS", "split", "arr_delay"]
    if grouped.isEmpty():
        return legs.select(*result, F.lit(0.0).alias("predicted_arr_delay"))
    encoder = Pipeline(stages=_encoder(DELAY_CATEGORICAL, DELAY_NUMERIC)).fit(grouped)
    rows = encoder.transform(grouped).select("features", "arr_delay", "weight", "validates")
    evaluator = RegressionEvaluator(labelCol="arr_delay", weightCol="weight", metricName="rmse")

    def fit(rows: DataFrame, strength: float):
        return _fit_to_end(LinearRegression(labelCol="arr_delay", weightCol="weight", regParam=strength), rows)

    def error(strength: float) -> float:
        return evaluator.evaluate(fit(rows.where("not validates"), strength).transform(rows.where("validates")))

    # With too few legs to validate a choice, the strongest ridge stays nearest to the mean.
    choosable = rows.select("validates").distinct().count() == 2
    model = fit(rows, min(reg_params, key=error) if choosable else max(reg_params))
    return model.transform(encoder.transform(legs)).select(*result, F.col("prediction").alias("predicted_arr_delay"))


#: Minutes between the aircraft's arrival and the planned departure below which it leaves ever later.
TURNAROUND_KNOTS = (-120, -60, -30, 0, 15, 30, 45, 60, 90)
LONGEST_DELAY = 1440


def turnaround_features(pairs: DataFrame) -> DataFrame:
    """What is known of a leg before it leaves: how late its aircraft came in, and the time left then.

    ``pairs`` are handovers. Legs whose own or inbound delay exceeds a day either way are left out.
    """
    time_left = movements.minutes_between(F.col("inbound.ACTUAL_ARR"), F.col("SCHED_DEP")).cast("double")
    rows = pairs.select(
        F.col("LEG_ID").alias("leg_id"), "SCHED_DEP", movements.departure_delay().alias("dep_delay_min"),
        movements.arrival_delay("inbound.").cast("double").alias("late_in"), time_left.alias("time_left"),
        F.hour("SCHED_DEP").cast("double").alias("hour"))
    rows = rows.where((F.abs("dep_delay_min") <= LONGEST_DELAY) & (F.abs("late_in") <= LONGEST_DELAY))
    short = {f"short_{i}": F.greatest(F.lit(float(k)) - F.col("time_left"), F.lit(0.0)) for i, k in enumerate(TURNAROUND_KNOTS)}
    return rows.withColumns(short)


def departure_delay_forecast(pairs: DataFrame, judged_from: str = "2019-03-01", reg_param: float = 0.1) -> DataFrame:
    """(leg_id, dep_delay_min, predicted_min) of the legs due to leave from ``judged_from`` on.

    A ridge regression fitted to the earlier legs. Missing turnaround time enters as one term per knot, so
    the forecast bends where an aircraft gets too late to be turned round in time. The fit takes one pass
    over the legs. Without earlier legs every forecast is 0.
    """
    rows = config.save_scratch(turnaround_features(pairs), "turnarounds")
    cut = F.lit(judged_from).cast("timestamp_ntz")
    earlier, judged = rows.where(F.col("SCHED_DEP") < cut), rows.where(F.col("SCHED_DEP") >= cut)
    if earlier.isEmpty():
        return judged.select("leg_id", "dep_delay_min", F.lit(0.0).alias("predicted_min"))
    names = ["late_in", "hour", *(f"short_{i}" for i in range(len(TURNAROUND_KNOTS)))]
    assemble = VectorAssembler(inputCols=names, outputCol="features")
    learner = LinearRegression(labelCol="dep_delay_min", predictionCol="predicted_min", regParam=reg_param, solver="normal")
    return learner.fit(assemble.transform(earlier)).transform(assemble.transform(judged)).select("leg_id", "dep_delay_min", "predicted_min")
