"""Areas within which people mostly ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.operators.areas import dense_areas
from veloledger.plans.trips import current_rides
from veloledger.session import saved


def station_ride_areas(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each station's area, its rides to and from other stations, and how many of them stay in the area."""
    start, end = F.col("start_station_id"), F.col("end_station_id")
    pairs = saved(current_rides(spark, landing_dir).where(start != end)
                  .groupBy(F.least(start, end).alias("a"), F.greatest(start, end).alias("b"))
                  .agg(F.count(F.lit(1)).alias("n")), "station-pairs")
    areas = saved(dense_areas(pairs), "station-areas")
    of_a, of_b = (areas.select(F.col("id").alias(end), F.col("area").alias(f"{end}_area")) for end in "ab")
    inside = F.when(F.col("a_area") == F.col("b_area"), F.col("n")).otherwise(0)
    return (pairs.join(of_a, "a").join(of_b, "b").withColumn("inside", inside)
            .select(F.inline(F.array(*[F.struct(F.col(end).alias("station_id"), F.col(f"{end}_area").alias("area_id"), "n", "inside")
                                       for end in "ab"])))
            .groupBy("station_id", "area_id").agg(F.sum("n").alias("rides"), F.sum("inside").alias("inside_rides")))
