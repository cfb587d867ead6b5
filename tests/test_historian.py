import pytest

from tidemark.plans import historian as H
from tidemark.plans import historian_sql as Q
from tests.oracle import assert_matches

CASES = [
    ("measurements_ingest", Q.MEASUREMENTS_INGEST),
    ("tag_recorded_values", Q.TAG_RECORDED_VALUES),
    ("tag_interpolated_grid", Q.TAG_INTERPOLATED_GRID),
    ("tag_value_at_times", Q.TAG_VALUE_AT_TIMES),
    ("tag_plot_downsample", Q.TAG_PLOT_DOWNSAMPLE),
    ("tag_summary", Q.TAG_SUMMARY),
    ("tag_hourly_summary", Q.TAG_HOURLY_SUMMARY),
    ("tag_calculated_interval", Q.TAG_CALCULATED_INTERVAL),
    ("tag_latest_value", Q.TAG_LATEST_VALUE),
    ("backfill_date_chunks", Q.BACKFILL_DATE_CHUNKS),
    ("point_type_catalog", Q.POINT_TYPE_CATALOG),
    ("asset_hierarchy", Q.ASSET_HIERARCHY),
    ("event_frames_ingest", Q.EVENT_FRAMES_INGEST),
    ("event_frames_in_range", Q.EVENT_FRAMES_IN_RANGE),
    ("event_frame_references", Q.EVENT_FRAME_REFERENCES),
    ("event_frame_tag_statistics", Q.EVENT_FRAME_TAG_STATISTICS),
    ("tag_recorded_at_frame_start", Q.TAG_RECORDED_AT_FRAME_START),
    ("event_frame_attribute_paths", Q.EVENT_FRAME_ATTRIBUTE_PATHS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_its_sql(spark, root, name, sql):
    assert_matches(getattr(H, name)(spark, root), root, sql)


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_attribute_rows_match_by_parsed_content(spark, request, which):
    where = request.getfixturevalue(which)
    assert_matches(H.event_frame_attribute_rows(spark, where), where, Q.EVENT_FRAME_ATTRIBUTE_ROWS,
                   json_columns=("value",))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_its_sql_on_odd_rows(spark, odd_root, name, sql):
    assert_matches(getattr(H, name)(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_approximate_quantiles_lie_within_one_percent_of_rank(spark, request, which):
    import math

    from tests.oracle import duck
    where = request.getfixturevalue(which)
    got = {r.tag_webid: r for r in H.tag_value_quantiles_approx(spark, where).collect()}
    pts = duck(where, "WITH" + Q._GOOD_POINTS + " SELECT tag_webid, value FROM pts")
    for tag, grp in pts.groupby("tag_webid"):
        vals = sorted(grp["value"])
        n = len(vals)
        r = got[tag]
        assert r.point_count == n
        for q, approx in ((0.5, r.approx_median), (0.95, r.approx_p95)):
            lo = max(0, math.floor(q * n - 0.01 * n) - 1)
            hi = min(n - 1, math.ceil(q * n + 0.01 * n))
            assert vals[lo] <= approx <= vals[hi]
