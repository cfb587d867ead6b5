"""DuckDB SQL stating what the CRM jobs return."""

_ACCEPTED = r"""
c AS (SELECT *, CAST(TRY_CAST(updated_at AS TIMESTAMPTZ) AS TIMESTAMP) AS seq FROM crm_changes),
ok AS (SELECT * FROM c WHERE id IS NOT NULL AND object_type IS NOT NULL AND seq IS NOT NULL)
"""

_CURRENT = _ACCEPTED + r""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY object_type, id ORDER BY seq DESC,
             archived DESC, properties DESC NULLS LAST, associations DESC NULLS LAST,
             created_at DESC NULLS LAST, archived_at DESC NULLS LAST, fetched_at DESC) AS rn FROM ok),
cur AS (SELECT object_type, id, CAST(TRY_CAST(created_at AS TIMESTAMPTZ) AS TIMESTAMP) AS created_at,
               seq AS updated_at, properties, associations
        FROM ranked WHERE rn = 1 AND NOT archived)
"""

CRM_OBJECTS_CURRENT = "WITH" + _CURRENT + "SELECT * FROM cur"

CRM_OBJECTS_HISTORY = "WITH" + _ACCEPTED + r""",
per AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_type, id, seq
          ORDER BY archived DESC, properties DESC NULLS LAST, associations DESC NULLS LAST) AS r
        FROM ok) WHERE r = 1),
l AS (SELECT *, lag(archived) OVER w AS parch, lag(properties) OVER w AS pprops,
             lag(associations) OVER w AS passoc, lag(seq) OVER w AS pseq
      FROM per WINDOW w AS (PARTITION BY object_type, id ORDER BY seq)),
kept AS (SELECT * FROM l WHERE archived OR pseq IS NULL OR parch
         OR properties IS DISTINCT FROM pprops OR associations IS DISTINCT FROM passoc),
v AS (SELECT *, lead(seq) OVER (PARTITION BY object_type, id ORDER BY seq) AS valid_to FROM kept)
SELECT object_type, id, seq AS valid_from, valid_to, properties, associations,
       valid_to IS NULL AS is_current
FROM v WHERE NOT archived
"""

CRM_PROPERTY_VALUES = "WITH" + _CURRENT + r""",
kv AS (SELECT object_type, id, unnest(map_entries(CAST(CAST(properties AS JSON) AS MAP(VARCHAR, VARCHAR)))) AS e
       FROM cur),
p AS (SELECT kv.object_type, kv.id, e.key AS name, e.value AS v, cp.type AS t,
             COALESCE(cp.multi_select, false) AS ms
      FROM kv LEFT JOIN (SELECT DISTINCT object_type, name, type, multi_select FROM crm_properties) cp
        ON cp.object_type = kv.object_type AND cp.name = e.key
      WHERE e.value IS NOT NULL AND e.value <> ''),
k AS (SELECT *, CASE WHEN t IN ('number', 'bool', 'date', 'datetime', 'enumeration') THEN t
                     ELSE 'string' END AS kind FROM p)
SELECT object_type, id, name, kind AS type, v AS value_string,
  CASE WHEN kind = 'number' AND regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(trim(v) AS DOUBLE) END AS value_double,
  CASE WHEN kind = 'bool' THEN
       CASE WHEN lower(trim(v)) IN ('false', 'f', 'no', 'n', '0') THEN false ELSE true END END AS value_boolean,
  CASE WHEN kind IN ('date', 'datetime') THEN
       CASE WHEN regexp_full_match(trim(v), '\d{4}-\d{2}-\d{2}') THEN CAST(TRY_CAST(trim(v) AS DATE) AS TIMESTAMP)
            WHEN regexp_matches(trim(v), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
              THEN CAST(TRY_CAST(trim(v) AS TIMESTAMPTZ) AS TIMESTAMP)
            WHEN regexp_full_match(trim(v), '-?\d{1,18}') THEN make_timestamp(CAST(trim(v) AS BIGINT) * 1000)
       END END AS value_timestamp,
  CASE WHEN kind = 'enumeration' AND ms THEN string_split(v, ';') END AS value_array
FROM k
"""

CRM_ASSOCIATION_BRIDGE = "WITH" + _CURRENT + r""",
rel AS (SELECT cur.object_type, cur.id, j.key AS to_type, j.value AS val, j.type AS vt
        FROM cur, json_each(cur.associations) j WHERE json_type(cur.associations) = 'OBJECT'),
ids AS (
  SELECT rel.object_type, rel.id, to_type, json_extract_string(e.value, '$.id') AS to_id,
         json_extract_string(e.value, '$.type') AS t
  FROM rel, json_each(rel.val, '$.results') e WHERE rel.vt = 'OBJECT'
  UNION ALL
  SELECT rel.object_type, rel.id, to_type, json_extract_string(e.value, '$') AS to_id, NULL AS t
  FROM rel, json_each(rel.val) e WHERE rel.vt = 'ARRAY')
SELECT id || '_' || to_id AS junction_id, object_type, id, to_type, to_id, min(t) AS association_type
FROM ids WHERE to_id IS NOT NULL GROUP BY ALL
"""

_CURSOR_ROWS = r"""
rows AS (SELECT object_type, id, archived,
                CAST(TRY_CAST(updated_at AS TIMESTAMPTZ) AS TIMESTAMP) AS updated_at, fetched_at
         FROM crm_changes WHERE TRY_CAST(updated_at AS TIMESTAMPTZ) IS NOT NULL)
"""

CRM_INCREMENTAL_SINCE = "WITH" + _CURSOR_ROWS + r""",
sel AS (SELECT * FROM rows WHERE updated_at > TIMESTAMP '2024-03-01')
SELECT *, (SELECT max(updated_at) FROM sel) AS next_cursor FROM sel
"""

CRM_NEXT_BATCH = "WITH" + _CURSOR_ROWS + r""",
cand AS (SELECT * FROM rows WHERE updated_at > TIMESTAMP '2024-02-01'),
b AS (SELECT max(updated_at) AS b FROM (SELECT updated_at FROM cand ORDER BY updated_at LIMIT 1000))
SELECT cand.*, b.b AS next_cursor FROM cand, b WHERE cand.updated_at <= b.b
"""

CRM_CAPPED_RUN = "WITH" + _CURSOR_ROWS + r""",
sel AS (SELECT * FROM rows WHERE updated_at > TIMESTAMP '2024-03-01' AND updated_at <= TIMESTAMP '2024-03-15')
SELECT *, least(TIMESTAMP '2024-03-15', (SELECT max(updated_at) FROM sel)) AS next_cursor FROM sel
"""

CRM_LOOKBACK_REREAD = r"""
SELECT object_type, id, CAST(TRY_CAST(updated_at AS TIMESTAMPTZ) AS TIMESTAMP) AS updated_at, archived,
       properties, associations, min(fetched_at) AS fetched_at
FROM crm_changes
WHERE CAST(TRY_CAST(updated_at AS TIMESTAMPTZ) AS TIMESTAMP) > TIMESTAMP '2024-02-29 23:55:00'
GROUP BY ALL
"""

CRM_TIME_SLICES = "WITH" + _CURSOR_ROWS + r""",
sel AS (SELECT *, CAST(ceil((epoch_us(updated_at) - epoch_us(TIMESTAMP '2024-01-01')) / 604800000000.0) AS BIGINT) - 1 AS k
        FROM rows WHERE updated_at > TIMESTAMP '2024-01-01' AND updated_at <= TIMESTAMP '2024-03-31 12:00:00')
SELECT object_type, id, updated_at, TIMESTAMP '2024-01-01' + k * INTERVAL 7 DAY AS window_start,
       least(TIMESTAMP '2024-01-01' + (k + 1) * INTERVAL 7 DAY, TIMESTAMP '2024-03-31 12:00:00') AS window_end
FROM sel
"""

CRM_CONTRACT_CHECK = r"""
SELECT count(*) AS row_count,
  count(*) FILTER (WHERE id IS NULL OR object_type IS NULL) AS null_key,
  count(*) FILTER (WHERE TRY_CAST(updated_at AS TIMESTAMPTZ) IS NULL) AS bad_sequence,
  count(*) FILTER (WHERE NOT COALESCE(json_valid(properties) AND json_type(properties) = 'OBJECT', false)) AS bad_payload,
  count(*) FILTER (WHERE archived AND TRY_CAST(archived_at AS TIMESTAMPTZ) IS NULL
                   AND TRY_CAST(updated_at AS TIMESTAMPTZ) IS NULL) AS delete_without_time,
  count(*) FILTER (WHERE COALESCE(json_valid(properties) AND json_type(properties) = 'OBJECT', false)
     AND COALESCE(list_bool_and(list_transform(
           map_values(CAST(CAST(properties AS JSON) AS MAP(VARCHAR, VARCHAR))), lambda x: x IS NULL OR x = '')), true))
     AS all_null_properties,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_changes)) AS exact_repeats
FROM crm_changes
"""

CRM_RECONCILE_MISSING = "WITH" + _CURRENT + r""",
ranked_d AS (SELECT *, row_number() OVER (PARTITION BY object_type, id ORDER BY seq DESC,
             archived DESC, properties DESC NULLS LAST, associations DESC NULLS LAST) AS rn
             FROM ok WHERE fetched_at < TIMESTAMP '2024-03-01'),
dest AS (SELECT object_type AS kind, id AS object_id, seq AS modified FROM ranked_d
         WHERE rn = 1 AND NOT archived)
SELECT object_type, id, updated_at FROM cur
WHERE NOT EXISTS (SELECT 1 FROM dest WHERE dest.kind IS NOT DISTINCT FROM cur.object_type
  AND dest.object_id IS NOT DISTINCT FROM cur.id AND dest.modified IS NOT DISTINCT FROM cur.updated_at)
"""

CHANGE_TOMBSTONES = r"""
SELECT DISTINCT * FROM (
  SELECT 'crm' AS source, object_type || ':' || id AS entity_key,
         CAST(TRY_CAST(CASE WHEN archived THEN COALESCE(archived_at, updated_at) ELSE updated_at END
                       AS TIMESTAMPTZ) AS TIMESTAMP) AS sequence,
         archived AS is_delete
  FROM crm_changes
  UNION ALL
  SELECT 'chat', channel_id || ':' || id, CAST(TRY_CAST(last_modified_at AS TIMESTAMPTZ) AS TIMESTAMP),
         removed_reason IS NOT NULL OR deleted_at IS NOT NULL
  FROM chat_messages) WHERE sequence IS NOT NULL
"""

DEAL_STAGE_DURATIONS = f"""
WITH history AS ({CRM_OBJECTS_HISTORY}),
versions AS (
  SELECT id, valid_from, valid_to, nullif(json_extract_string(properties, '$.dealstage'), '') AS stage
  FROM history WHERE object_type = 'deals'),
marked AS (
  SELECT *, CASE WHEN lag(valid_to) OVER w = valid_from AND lag(stage) OVER w IS NOT DISTINCT FROM stage
    THEN 0 ELSE 1 END AS starts
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY valid_from)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY valid_from) AS stay FROM marked),
stays AS (
  SELECT id, stage, min(valid_from) AS first_at, bool_or(valid_to IS NULL) AS is_open, max(valid_to) AS last_at
  FROM numbered WHERE stage IS NOT NULL GROUP BY id, stage, stay)
SELECT stage, count(DISTINCT id) AS deals, count(*) AS stays, count_if(is_open) AS open_stays,
  median(CASE WHEN NOT is_open THEN (epoch_us(last_at) - epoch_us(first_at)) / 86.4e9 END) AS median_days
FROM stays GROUP BY stage
"""


def _linked_ids(relation: str) -> str:
    entry = f"CASE WHEN json_valid(associations) THEN json_extract(associations, '$.{relation}') END"
    entries = f"CASE json_type({entry}) WHEN 'OBJECT' THEN json_extract({entry}, '$.results') ELSE {entry} END"
    return f"""coalesce(list_filter(list_transform(TRY_CAST({entries} AS JSON[]),
      lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN e->>'id' ELSE e->>'$' END), lambda i: i IS NOT NULL), [])"""


CRM_CONTACTS_TABLE = "WITH" + _CURRENT + f"""
SELECT id, created_at, updated_at, nullif(properties->>'firstname', '') AS firstname,
  nullif(properties->>'lastname', '') AS lastname, nullif(properties->>'email', '') AS email,
  nullif(properties->>'lifecyclestage', '') AS lifecyclestage,
  TRY_CAST(properties->>'annualrevenue' AS DOUBLE) AS annualrevenue,
  {_linked_ids("companies")} AS company_ids, {_linked_ids("deals")} AS deal_ids, {_linked_ids("tickets")} AS ticket_ids
FROM cur WHERE object_type = 'contacts'
"""
