"""Jobs that own a table write it: what they publish is read back and checked."""

import pytest

from caregrid.plans import etl
from caregrid.sources.tables import RawTables, read_published
from tests.helpers import rows_of_spark


@pytest.mark.parametrize("job, name", [
    (etl.quality_gate_rejects, "facilities_quarantine"),
    (etl.capability_index, "capability_index"),
    (etl.facility_geo_audit, "facility_geo_audit"),
    (etl.facilities_vs_source, "facilities_vs_source"),
])
def test_job_returns_what_it_published(spark, small_dir, job, name):
    got = job(spark, small_dir)
    assert rows_of_spark(got, got.columns) == rows_of_spark(read_published(spark, name), got.columns)
    assert not got.isEmpty()


def test_every_raw_listing_is_clean_or_quarantined(spark, small_dir):
    etl.facilities_clean(spark, small_dir)
    etl.quality_gate_rejects(spark, small_dir)
    parts = [read_published(spark, name).count() for name in ("facilities_clean", "facilities_quarantine")]
    assert sum(parts) == RawTables(spark, small_dir).facilities.count()
