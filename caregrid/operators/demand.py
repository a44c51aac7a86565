"""Demand views over the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketch behind approx_users.
APPROX_RSD = 0.01


def monthly_demand(req_places: DataFrame) -> DataFrame:
    """Requests and approximate distinct users per (calendar month, place).

    The user count is a mergeable HyperLogLog++ sketch, so it aggregates
    map-side and never gathers a month's users into one task.
    """
    month = F.date_trunc("month", F.col("requested_at"))
    return req_places.groupBy(month.alias("month"), "place_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("user_email", APPROX_RSD).alias("approx_users"),
    ).select("month", "place_id", F.col("n_requests").cast("bigint"), F.col("approx_users").cast("bigint"))
