"""The route network of current flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.graph import shortest_hops
from tarmac.plans.airline import Lake


def route_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every city, the cities reachable by chaining flights, with the fewest
    flights needed (dates and airlines ignored)."""
    dim = Lake.from_raw(spark, data_dir).dim("flights")
    hops = shortest_hops(dim, "origin", "destination")
    return hops.select(
        F.col("from_node").alias("from_city"), F.col("to_node").alias("to_city"),
        F.col("hops").cast("int").alias("min_flights"),
    )
