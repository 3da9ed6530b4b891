"""Each job against its DuckDB reference query over the same tables."""

import pytest

from compare import assert_matches, duck
from velofleet.operators import dashboard, lookup, performance, profile, rides, timeline
from velofleet.plans import catalog

CASES = [
    # (job, reference SQL, JSON columns)
    ("service_bounds", performance.SERVICE_BOUNDS_SQL, ()),
    ("last_cycle_rides", performance.LAST_CYCLE_RIDES_SQL, ()),
    ("top_rides", performance.TOP_RIDES_SQL, ()),
    ("recent_deployments", performance.RECENT_DEPLOYMENTS_SQL, ()),
    ("performance_feed", performance.PERFORMANCE_FEED_SQL, ()),
    ("qr_aliases", performance.QR_ALIASES_SQL, ()),
    ("vehicle_performance", performance.VEHICLE_PERFORMANCE_SQL, ("response",)),
    ("performance_for_bi", dashboard.PERFORMANCE_FOR_BI_SQL, ()),
    ("filter_bi", dashboard.FILTER_BI_SQL, ()),
    ("cycle_numbers", dashboard.CYCLE_NUMBERS_SQL, ()),
    ("vehicle_usage", dashboard.VEHICLE_USAGE_SQL, ()),
    ("cycle_usage", dashboard.CYCLE_USAGE_SQL, ()),
    ("usage_history", dashboard.USAGE_HISTORY_SQL, ()),
    ("ride_segments", dashboard.RIDE_SEGMENTS_SQL, ()),
    ("data_quality_report", dashboard.DATA_QUALITY_REPORT_SQL, ()),
    ("classify_keys", lookup.CLASSIFY_KEYS_SQL, ()),
    ("lookup_performance", lookup.LOOKUP_PERFORMANCE_SQL, ("response",)),
    ("resolve_vehicles", lookup.RESOLVE_VEHICLES_SQL, ()),
    ("lookup_status_counts", lookup.LOOKUP_STATUS_COUNTS_SQL, ()),
    ("report_summaries", lookup.REPORT_SUMMARIES_SQL, ()),
    ("status_timeline", timeline.STATUS_TIMELINE_SQL, ()),
    ("timeline_tail", timeline.TIMELINE_TAIL_SQL, ()),
    ("ride_kms_and_mins", timeline.RIDE_KMS_AND_MINS_SQL, ()),
    ("offending_rides", timeline.OFFENDING_RIDES_SQL, ()),
    ("offender_counts", timeline.OFFENDER_COUNTS_SQL, ()),
    ("last_cycle_offenders", timeline.LAST_CYCLE_OFFENDERS_SQL, ()),
    ("rides_without_amount", timeline.RIDES_WITHOUT_AMOUNT_SQL, ()),
    ("missing_amount_overlap", timeline.MISSING_AMOUNT_OVERLAP_SQL, ()),
    ("pricing_points", timeline.PRICING_POINTS_SQL, ()),
    ("rides_ending_after_pickup", timeline.RIDES_ENDING_AFTER_PICKUP_SQL, ()),
    ("ride_distance", rides.RIDE_DISTANCE_SQL, ()),
    ("ride_duration", rides.RIDE_DURATION_SQL, ()),
    ("service_coverage", rides.SERVICE_COVERAGE_SQL, ()),
    ("column_info", profile.COLUMN_INFO_SQL, ()),
    ("describe_numeric", profile.DESCRIBE_NUMERIC_SQL, ()),
    ("describe_text", profile.DESCRIBE_TEXT_SQL, ()),
    ("distinct_counts", profile.DISTINCT_COUNTS_SQL, ()),
    ("qr_cardinality", profile.QR_CARDINALITY_SQL, ()),
    ("qr_conflicts", profile.QR_CONFLICTS_SQL, ()),
    ("length_profile", profile.LENGTH_PROFILE_SQL, ()),
    ("preview", profile.PREVIEW_SQL, ()),
]


@pytest.fixture(scope="module", params=["sf", "odd"])
def root(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, root, con, name, sql, json_cols):
    assert_matches(getattr(catalog, name)(spark, root), con, sql, json_cols=json_cols)
