"""Reference SQL of the module records."""

CRM_MODULE_HISTORY = """
WITH changes AS (
  SELECT module, record_id, modified_time AS valid_from, false AS deleted, name, owner.id AS owner_id, fields, fetched_at
  FROM module_records WHERE module NOT IN ('Roles', 'Profiles')
  UNION ALL
  SELECT d.module, d.record_id, d.deleted_time, true, NULL, NULL, NULL, d.fetched_at
  FROM (SELECT module_deletion AS d FROM landed_records WHERE module_deletion IS NOT NULL)),
kept AS (
  SELECT * FROM changes WHERE valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY module, record_id, valid_from ORDER BY deleted DESC, fetched_at DESC) = 1),
versions AS (SELECT *, lead(valid_from) OVER (PARTITION BY module, record_id ORDER BY valid_from) AS valid_to FROM kept)
SELECT module, record_id, valid_from, valid_to, name, owner_id, fields, valid_to IS NULL AS is_current
FROM versions WHERE NOT deleted
"""
