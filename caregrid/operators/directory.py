"""Postal directory rollups and survey-indicator cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import in_bbox
from ..functions.text import lower_trim
from ..sources.schemas import INDICATOR_COLUMNS


def pincode_deduped(directory: DataFrame) -> DataFrame:
    """One row per (pincode, district, statename): mean numeric coordinates, office
    count, smallest region/division; centroids outside the bounding box become NULL."""
    g = directory.groupBy("pincode", "district", "statename").agg(
        F.avg(F.col("latitude").try_cast("double")).alias("latitude"),
        F.avg(F.col("longitude").try_cast("double")).alias("longitude"),
        F.count(F.lit(1)).alias("office_count"),
        F.min("regionname").alias("regionname"),
        F.min("divisionname").alias("divisionname"),
    )
    ok = F.coalesce(in_bbox("latitude", "longitude"), F.lit(False))
    return g.select(
        "pincode", "district", "statename",
        F.when(ok, F.col("latitude")).alias("latitude"),
        F.when(ok, F.col("longitude")).alias("longitude"),
        "office_count", "regionname", "divisionname",
    )


def pincode_lookup(directory: DataFrame) -> DataFrame:
    """One (district, state) per pincode from offices with a real state; the two
    values are independent minimums and may come from different offices."""
    return (directory.filter(F.col("statename").isNotNull() & (lower_trim("statename") != "na"))
            .groupBy("pincode")
            .agg(F.min("district").alias("district"), F.min("statename").alias("statename")))


def indicators_clean(indicators: DataFrame) -> DataFrame:
    return indicators.select(
        lower_trim("district_name").alias("district_name"),
        lower_trim("state_ut").alias("state_ut"),
        *INDICATOR_COLUMNS,
    )


# DuckDB statements of the directory rollups and indicator cleaning.
PINCODE_DEDUPED_SQL = """
WITH g AS (
  SELECT pincode, district, statename,
         avg(TRY_CAST(latitude AS DOUBLE)) AS latitude, avg(TRY_CAST(longitude AS DOUBLE)) AS longitude,
         count(*) AS office_count, min(regionname) AS regionname, min(divisionname) AS divisionname
  FROM pincode_directory GROUP BY pincode, district, statename)
SELECT pincode, district, statename,
       CASE WHEN latitude BETWEEN 6 AND 38 AND longitude BETWEEN 68 AND 98 THEN latitude END AS latitude,
       CASE WHEN latitude BETWEEN 6 AND 38 AND longitude BETWEEN 68 AND 98 THEN longitude END AS longitude,
       office_count, regionname, divisionname
FROM g
"""

PINCODE_LOOKUP_SQL = """
SELECT pincode, min(district) AS district, min(statename) AS statename
FROM pincode_directory
WHERE statename IS NOT NULL AND lower(trim(statename)) <> 'na'
GROUP BY pincode
"""

INDICATORS_CLEAN_SQL = """
SELECT lower(trim(district_name)) AS district_name, lower(trim(state_ut)) AS state_ut,
       * EXCLUDE (district_name, state_ut)
FROM district_indicators
"""
