"""Models fitted to trips with Spark's own learners: trip durations and taxi stands."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import minutes_between
from starmart.plans.taxi import clean_trips, distinct_trips
from starmart.plans.zones import with_zone, zone_cells
from starmart.schema import DROPOFF, PICKUP
from starmart.session import materialize, staging_path
from starmart.sources.tables import read_table

LEARN_UNTIL = "2026-03-02 00:00:00"


def duration_features(trips: DataFrame) -> DataFrame:
    """Append ``features``, known when a trip starts: its planned distance, and the hour on working days and weekends."""
    miles = F.log(F.greatest(F.coalesce("trip_distance", F.lit(1.0)), F.lit(0.01)))
    weekend = F.dayofweek(PICKUP).isin(1, 7)
    hour = F.hour(PICKUP) + F.when(weekend, 24).otherwise(0)
    inputs = {"_miles": miles, "_miles2": miles * miles, "_miles3": miles * miles * miles}
    inputs |= {f"_hour{h}": F.coalesce((hour == h).cast("double"), F.lit(0.0)) for h in range(48)}
    inputs |= {f"_rate{r}": F.coalesce((F.col("RatecodeID") == r).cast("double"), F.lit(0.0)) for r in range(1, 7)}
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(trips.withColumns(inputs)).drop(*inputs)


def usable_durations(trips: DataFrame) -> DataFrame:
    """Trips of 1 to 180 minutes and up to 100 miles, with ``actual_minutes``."""
    minutes = minutes_between(PICKUP, DROPOFF)
    miles = F.col("trip_distance")
    return trips.withColumn("actual_minutes", minutes).where(F.col("actual_minutes").between(1, 180) & (miles > 0) & (miles <= 100))


def fit_durations(trips: DataFrame) -> LinearRegressionModel:
    """Fit the logarithm of the minutes, so that predictions are never negative and errors count in proportion."""
    learning = duration_features(trips).select("features", F.log("actual_minutes").alias("label"))
    return LinearRegression(regParam=1e-4).fit(learning)


def predict_durations(model: LinearRegressionModel, trips: DataFrame) -> DataFrame:
    """Append ``predicted_minutes``, kept between a second and a day."""
    predicted = model.setPredictionCol("_log").transform(duration_features(trips))
    bounded = F.least(F.greatest(F.exp("_log"), F.lit(1 / 60)), F.lit(1440.0))
    return predicted.withColumn("predicted_minutes", bounded).drop("_log", "features")


def trip_duration_model(trips: DataFrame, model_path: str, until: str = LEARN_UNTIL) -> DataFrame:
    """Learn from trips picked up before ``until``, store the model and predict all later ones."""
    kept, split = usable_durations(trips), F.lit(until).cast("timestamp_ntz")
    fit_durations(kept.where(F.col(PICKUP) < split)).save(model_path)
    model = LinearRegressionModel.load(model_path)
    return predict_durations(model, kept.where(F.col(PICKUP) >= split)).select("trip_id", "actual_minutes", "predicted_minutes")


def pickup_stand_clusters(trips: DataFrame, zones: DataFrame, stands: int = 20) -> DataFrame:
    """Group the pickup points inside zones around ``stands`` centres; trips at one point weigh in as one row."""
    placed = with_zone(trips, zone_cells(zones), "pickup").where(F.col("pickup_zone_id").isNotNull())
    points = placed.groupBy("pickup_longitude", "pickup_latitude").agg(F.count(F.lit(1)).cast("double").alias("trips"))
    assembler = VectorAssembler(inputCols=["pickup_longitude", "pickup_latitude"], outputCol="features")
    points = assembler.transform(materialize(points, "pickup-points"))
    if points.isEmpty():
        return trips.sparkSession.createDataFrame([], "stand_id int, longitude double, latitude double, trips long")
    model = KMeans(k=stands, weightCol="trips", maxIter=300, tol=1e-5, seed=11, predictionCol="stand_id").fit(points)
    centres = trips.sparkSession.createDataFrame([(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())], "stand_id int, longitude double, latitude double")
    counted = model.transform(points).groupBy("stand_id").agg(F.sum("trips").cast("long").alias("trips"))
    return centres.join(counted, "stand_id").select("stand_id", "longitude", "latitude", "trips")


# Jobs over a data folder -----------------------------------------------------


def trip_duration_model_job(spark: SparkSession, root: str) -> DataFrame:
    return trip_duration_model(clean_trips(read_table(spark, root, "trip_records")), staging_path(spark, "duration-model"))


def pickup_stand_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return pickup_stand_clusters(distinct_trips(read_table(spark, root, "trip_records")), read_table(spark, root, "zones"))
