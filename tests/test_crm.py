import pytest

from tidemark.plans import crm as C
from tidemark.plans import crm_sql as Q
from tests.oracle import assert_matches

CASES = [
    ("crm_objects_current", Q.CRM_OBJECTS_CURRENT),
    ("crm_objects_history", Q.CRM_OBJECTS_HISTORY),
    ("crm_property_values", Q.CRM_PROPERTY_VALUES),
    ("crm_association_bridge", Q.CRM_ASSOCIATION_BRIDGE),
    ("crm_incremental_since", Q.CRM_INCREMENTAL_SINCE),
    ("crm_next_batch", Q.CRM_NEXT_BATCH),
    ("crm_capped_run", Q.CRM_CAPPED_RUN),
    ("crm_lookback_reread", Q.CRM_LOOKBACK_REREAD),
    ("crm_time_slices", Q.CRM_TIME_SLICES),
    ("crm_contract_check", Q.CRM_CONTRACT_CHECK),
    ("crm_reconcile_missing", Q.CRM_RECONCILE_MISSING),
    ("change_tombstones", Q.CHANGE_TOMBSTONES),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_its_sql(spark, root, name, sql):
    assert_matches(getattr(C, name)(spark, root), root, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_its_sql_on_odd_rows(spark, odd_root, name, sql):
    assert_matches(getattr(C, name)(spark, odd_root), odd_root, sql)
