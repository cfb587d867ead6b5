import pytest

from tidemark.plans import product_events as P
from tidemark.plans import product_events_sql as Q
from tests.oracle import assert_matches

CASES = [
    ("product_events_ingest", Q.PRODUCT_EVENTS_INGEST),
    ("traffic_by_country", Q.TRAFFIC_BY_COUNTRY),
    ("user_acquisition", Q.USER_ACQUISITION),
    ("events_summary", Q.EVENTS_SUMMARY),
    ("page_performance", Q.PAGE_PERFORMANCE),
    ("device_breakdown", Q.DEVICE_BREAKDOWN),
    ("landing_page_performance", Q.LANDING_PAGE_PERFORMANCE),
    ("ecommerce_purchases", Q.ECOMMERCE_PURCHASES),
    ("purchase_journey", Q.PURCHASE_JOURNEY),
    ("checkout_journey", Q.CHECKOUT_JOURNEY),
    ("promotions_performance", Q.PROMOTIONS_PERFORMANCE),
    ("user_retention", Q.USER_RETENTION),
    ("demographic_details", Q.DEMOGRAPHIC_DETAILS),
    ("tech_details", Q.TECH_DETAILS),
    ("custom_event_report", Q.CUSTOM_EVENT_REPORT),
    ("report_restatement", Q.REPORT_RESTATEMENT),
    ("custom_property_key_names", Q.CUSTOM_PROPERTY_KEY_NAMES),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_its_sql(spark, root, name, sql):
    assert_matches(getattr(P, name)(spark, root), root, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_its_sql_on_odd_rows(spark, odd_root, name, sql):
    assert_matches(getattr(P, name)(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_approximate_daily_users_stay_within_the_allowed_error(spark, request, which):
    where = request.getfixturevalue(which)
    approx = P.daily_active_users_approx(spark, where)
    exact = P.report(P._events(spark, where), ["date", "country"], ["active_users"])
    rows = approx.join(exact, [approx.date.eqNullSafe(exact.date),
                               approx.country.eqNullSafe(exact.country)]).collect()
    assert len(rows) == exact.count() == approx.count()
    close = 0
    for r in rows:
        if r.active_users < 100:
            assert r.approx_active_users == r.active_users
        assert abs(r.approx_active_users - r.active_users) <= 0.10 * r.active_users
        close += abs(r.approx_active_users - r.active_users) <= 0.05 * r.active_users
    assert close >= 0.95 * len(rows)


def test_events_are_not_copied_for_distinct_counts(spark, root):
    plan = P.user_acquisition(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
