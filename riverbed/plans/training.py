"""Step detection: phone movement paired with step-trainer distances, and a model of one from the other.

The set holds no personal data: customers appear under a pseudonym. Movement over the last five seconds
is computed per customer and ten minutes, with the readings of the five seconds before as context, so a
customer with very many readings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed import inputs
from riverbed.functions.keys import pseudonym
from riverbed.plans.lake import customer_trusted, zone_store
from riverbed.session import fresh_path, job_dir

#: Milliseconds of movement that a row sums up, and of the stretches that are computed apart.
RECENT, STRETCH = 5_000, 600_000
FEATURES = ["x", "y", "z", "motion_5s"]
#: At most this share of the customers is held out. Customers are dealt by the first digits of their pseudonym.
HELD_OUT, DIGITS = 0.25, 3


def recent_motion(readings: DataFrame) -> DataFrame:
    """``(email, timeStamp, motion_5s)``: mean strength of a phone's distinct readings in the five seconds up to each instant."""
    strength = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    distinct = readings.select("email", "timeStamp", "x", "y", "z").distinct().select("email", "timeStamp", strength.alias("strength"))
    own = F.floor(F.col("timeStamp") / STRETCH)
    last = F.floor((F.col("timeStamp") + RECENT - 1) / STRETCH)
    spread = distinct.withColumn("own", own).withColumn("stretch", F.explode(F.sequence(own, last)))
    recent = Window.partitionBy("email", "stretch").orderBy("timeStamp").rangeBetween(1 - RECENT, 0)
    return (spread.withColumn("motion_5s", F.avg("strength").over(recent)).where("own = stretch")
            .groupBy("email", "timeStamp").agg(F.first("motion_5s").alias("motion_5s")))


def sensor_training_set(customers: DataFrame, readings: DataFrame, trainer: DataFrame) -> DataFrame:
    """Distances of step trainers with the movement of their consenting owner's phone at the same instant.

    Readings from before the owner's consent, or without all three axes, are left out. Owners of a shared
    device each get their own rows; repeated readings and customer records add none.
    """
    owners = customer_trusted(customers).select("email", "serialNumber", "shareWithResearchAsOfDate").distinct()
    phone = readings.where("x is not null and y is not null and z is not null").withColumnRenamed("user", "email")
    phone = phone.join(owners, "email").where("timeStamp >= shareWithResearchAsOfDate")
    distances = trainer.where("reading is not null").select("serialNumber", F.col("sensorReadingTime").alias("timeStamp"), F.col("reading").alias("distance")).distinct()
    paired = phone.select("email", "serialNumber", "timeStamp", "x", "y", "z").distinct().join(distances, ["serialNumber", "timeStamp"])
    return (paired.join(recent_motion(phone), ["email", "timeStamp"])
            .select(pseudonym("email").alias("user_key"), "serialNumber", F.col("timeStamp").alias("reading_time"), "distance", "x", "y", "z", "motion_5s").distinct())


def with_held_out(rows: DataFrame) -> DataFrame:
    """``rows`` with ``held_out``: the same customers on every run, nearly ``HELD_OUT`` of them if there are many."""
    bucket = F.substring("user_key", 1, DIGITS)
    sizes = rows.select("user_key").distinct().groupBy(bucket.alias("b")).count().orderBy("b").collect()
    total, seen, limit = sum(r["count"] for r in sizes), 0, ""
    for r in sizes:
        seen += r["count"]
        if seen > HELD_OUT * total:
            break
        limit = r["b"]
    return rows.withColumn("held_out", bucket <= limit)


def fit_distance(train: DataFrame) -> PipelineModel:
    """Least squares on movement and its squares and products. The solver sums over all rows once, on the executors."""
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="movement"),
                            PolynomialExpansion(degree=2, inputCol="movement", outputCol="terms"),
                            LinearRegression(featuresCol="terms", labelCol="distance", solver="normal", regParam=1e-3)]).fit(train)


def predicted(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_distance``, to the nearest millionth of a centimetre."""
    columns = [*rows.columns, F.round("prediction", 6).alias("predicted_distance")]
    return model.transform(rows).select(*columns)


def saved_distance_model(spark: SparkSession) -> PipelineModel:
    """The model that the last training job saved, in whichever application."""
    return PipelineModel.load(zone_store(spark).read("distance_models").first()["path"])


# ---- jobs ------------------------------------------------------------------------------------------------

def sensor_training_set_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training set as a Parquet zone and return it."""
    return zone_store(spark).replace("sensor_training_set", sensor_training_set(
        inputs.customer_landing(spark, folder), inputs.accelerometer_landing(spark, folder), inputs.step_trainer_landing(spark, folder)))


def step_distance_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the distance model, and return its estimates for training and held-out customers.

    The table ``distance_models`` of the lake names the saved model with its mean squared error on held-out
    rows, and that of always guessing the training mean.
    """
    rows = with_held_out(sensor_training_set_job(spark, folder))
    train = rows.where("not held_out")
    out = ["user_key", "serialNumber", "reading_time", "distance", "held_out"]
    if train.isEmpty():
        return rows.select(*out, F.lit(0.0).alias("predicted_distance"))
    model = fit_distance(train)
    path = fresh_path(f"{job_dir(spark, 'lake')}/models/distance")
    model.save(path)
    scored = predicted(model, rows)
    mean = train.agg(F.avg("distance")).first()[0]
    squared = lambda guess: F.avg(F.when(F.col("held_out"), (F.col("distance") - guess) ** 2))
    report = scored.agg(squared(F.col("predicted_distance")).alias("held_out_error"), squared(F.lit(mean)).alias("error_of_mean"),
                        F.count_if("held_out").alias("held_out_rows"))
    zone_store(spark).replace("distance_models", report.select(F.lit(path).alias("path"), "held_out_error", "error_of_mean", "held_out_rows"))
    return scored.select(*out, "predicted_distance")
