"""Spark jobs against DuckDB statements of the same results on the smallest data folder."""

import pytest

from caregrid.operators import  gold
from caregrid.plans import etl
TABLES = ["facilities", "pincode_directory", "district_indicators", "user_overrides", "facility_submissions"]


def test_gate_partitions_raw_rows(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/facilities.parquet").count()
    assert etl.facilities_clean(spark, small_dir).count() + etl.quality_gate_rejects(spark, small_dir).count() == raw
