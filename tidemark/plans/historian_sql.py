"""DuckDB SQL stating what the historian jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names; tests compare the Spark jobs with them.
"""

# Good points: the latest read per (tag, timestamp), numeric and not flagged bad.
_GOOD_POINTS = r"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tag_webid, "timestamp"
            ORDER BY ingestion_timestamp DESC, value DESC NULLS LAST, good DESC NULLS LAST,
                     questionable DESC NULLS LAST, substituted DESC NULLS LAST,
                     annotated DESC NULLS LAST, units DESC NULLS LAST) AS rn
  FROM measurements WHERE "timestamp" IS NOT NULL),
pts AS (
  SELECT tag_webid, "timestamp" AS ts, TRY_CAST(value AS DOUBLE) AS value,
         NULLIF(trim(units), '') AS units
  FROM ranked
  WHERE rn = 1 AND TRY_CAST(value AS DOUBLE) IS NOT NULL AND COALESCE(good, true)),
steps AS (SELECT point_webid AS tag_webid, COALESCE(step, false) AS step FROM pi_points)
"""

MEASUREMENTS_INGEST = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tag_webid, "timestamp"
            ORDER BY ingestion_timestamp DESC, value DESC NULLS LAST, good DESC NULLS LAST,
                     questionable DESC NULLS LAST, substituted DESC NULLS LAST,
                     annotated DESC NULLS LAST, units DESC NULLS LAST) AS rn
  FROM measurements WHERE "timestamp" IS NOT NULL)
SELECT tag_webid, "timestamp", TRY_CAST(value AS DOUBLE) AS value,
       CASE WHEN TRY_CAST(value AS DOUBLE) IS NULL THEN value END AS state,
       COALESCE(good, true) AS good, COALESCE(questionable, false) AS questionable,
       COALESCE(substituted, false) AS substituted, COALESCE(annotated, false) AS annotated,
       NULLIF(trim(units), '') AS units, ingestion_timestamp
FROM ranked WHERE rn = 1
"""

TAG_RECORDED_VALUES = "WITH" + _GOOD_POINTS + r"""
SELECT tag_webid, ts AS "timestamp", value FROM pts
WHERE ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-02-08'
"""

# Value of each series at each instant of a regular grid, by as-of joins
# backward and forward.
_GRID_VALUES = r"""
tags AS (SELECT DISTINCT tag_webid FROM pts),
probes AS (SELECT t.tag_webid, g.g FROM tags t CROSS JOIN grid g),
back AS (SELECT p.tag_webid, p.g, b.ts AS t0, b.value AS v0
         FROM probes p ASOF LEFT JOIN pts b ON p.tag_webid = b.tag_webid AND p.g >= b.ts),
fwd AS (SELECT p.tag_webid, p.g, p.t0, p.v0, f.ts AS t1, f.value AS v1
        FROM back p ASOF LEFT JOIN pts f ON p.tag_webid = f.tag_webid AND p.g <= f.ts)
SELECT fwd.tag_webid, g AS {out},
  CASE WHEN t0 = g THEN v0
       WHEN t0 IS NULL OR t1 IS NULL THEN NULL
       WHEN COALESCE(s.step, false) THEN v0
       ELSE v0 + (v1 - v0) * (epoch_us(g) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS value
FROM fwd LEFT JOIN steps s USING (tag_webid)
"""

TAG_INTERPOLATED_GRID = "WITH" + _GOOD_POINTS + r""",
grid AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-02-08',
                                       INTERVAL 1 HOUR)) AS g),
""" + _GRID_VALUES.format(out="grid_time")

TAG_VALUE_AT_TIMES = "WITH" + _GOOD_POINTS + r""",
grid AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 12:00:00',
                                       TIMESTAMP '2024-03-31 12:00:00', INTERVAL 1 DAY)) AS g),
""" + _GRID_VALUES.format(out="probe_time")

TAG_PLOT_DOWNSAMPLE = "WITH" + _GOOD_POINTS + r""",
inside AS (
  SELECT tag_webid, ts, value,
         (epoch_us(ts) - epoch_us(TIMESTAMP '2024-02-01')) // 2016000000 AS i
  FROM pts WHERE ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-02-08'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY tag_webid, i ORDER BY value, ts) AS lo,
            row_number() OVER (PARTITION BY tag_webid, i ORDER BY value DESC, ts) AS hi
  FROM inside)
SELECT DISTINCT tag_webid, TIMESTAMP '2024-02-01' + i * INTERVAL 2016 SECOND AS interval_start,
       ts AS "timestamp", value
FROM r WHERE lo = 1 OR hi = 1
"""

TAG_SUMMARY = "WITH" + _GOOD_POINTS + r""",
inside AS (
  SELECT p.*, COALESCE(s.step, false) AS step,
         lead(ts) OVER (PARTITION BY p.tag_webid ORDER BY ts) AS nts,
         lead(value) OVER (PARTITION BY p.tag_webid ORDER BY ts) AS nv
  FROM pts p LEFT JOIN steps s USING (tag_webid)
  WHERE ts >= TIMESTAMP '2024-02-01' AND ts < TIMESTAMP '2024-02-08')
SELECT tag_webid, count(*) AS point_count, min(value) AS minimum, max(value) AS maximum,
  avg(value) AS event_average,
  COALESCE(sum(CASE WHEN nts IS NULL THEN NULL
               WHEN step THEN value * (epoch_us(nts) - epoch_us(ts)) / 1e6
               ELSE (value + nv) / 2 * (epoch_us(nts) - epoch_us(ts)) / 1e6 END), 0) AS total,
  CASE WHEN count(*) >= 2 THEN
    COALESCE(sum(CASE WHEN nts IS NULL THEN NULL
               WHEN step THEN value * (epoch_us(nts) - epoch_us(ts)) / 1e6
               ELSE (value + nv) / 2 * (epoch_us(nts) - epoch_us(ts)) / 1e6 END), 0)
    / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) END AS time_average
FROM inside GROUP BY tag_webid
"""

TAG_HOURLY_SUMMARY = "WITH" + _GOOD_POINTS + r""",
seg AS (
  SELECT p.tag_webid, COALESCE(s.step, false) AS step, ts AS t0, value AS v0,
         lead(ts) OVER (PARTITION BY p.tag_webid ORDER BY ts) AS t1,
         lead(value) OVER (PARTITION BY p.tag_webid ORDER BY ts) AS v1
  FROM pts p LEFT JOIN steps s USING (tag_webid)),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-02-07 23:00:00',
                                        INTERVAL 1 HOUR)) AS h),
parts AS (
  SELECT seg.*, h, greatest(t0, h) AS a, least(t1, h + INTERVAL 1 HOUR) AS b
  FROM seg JOIN hours ON t1 IS NOT NULL AND t0 < h + INTERVAL 1 HOUR AND t1 > h),
vals AS (
  SELECT *, (epoch_us(b) - epoch_us(a)) / 1e6 AS w,
    CASE WHEN step THEN v0 ELSE v0 + (v1 - v0) * (epoch_us(a) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS va,
    CASE WHEN step THEN v0 ELSE v0 + (v1 - v0) * (epoch_us(b) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS vb
  FROM parts WHERE b > a)
SELECT tag_webid, h AS bucket_start, sum((va + vb) / 2 * w) AS total, sum(w) AS covered_seconds,
       sum((va + vb) / 2 * w) / sum(w) AS time_average
FROM vals GROUP BY tag_webid, h HAVING sum(w) > 0
"""

TAG_CALCULATED_INTERVAL = "WITH" + _GOOD_POINTS + r"""
SELECT tag_webid, make_timestamp((epoch_us(ts) // 900000000) * 900000000) AS interval_start,
       avg(value) AS average, count(*) AS point_count
FROM pts GROUP BY ALL
"""

TAG_DAILY_CALCULATIONS = "WITH" + _GOOD_POINTS + r""",
daily AS (SELECT tag_webid, CAST(ts AS DATE) AS day, min(value) AS lo, max(value) AS hi, count(*) AS n,
                 stddev_pop(value) AS sd FROM pts GROUP BY ALL)
SELECT tag_webid, day, unnest(['Minimum', 'Maximum', 'Range', 'Count', 'StdDev']) AS calculation_type,
       unnest([lo, hi, hi - lo, CAST(n AS DOUBLE), sd]) AS value FROM daily
"""

TAG_LATEST_VALUE = "WITH" + _GOOD_POINTS + r"""
SELECT tag_webid, ts AS "timestamp", value, units FROM (
  SELECT *, row_number() OVER (PARTITION BY tag_webid ORDER BY ts DESC) AS r FROM pts) WHERE r = 1
"""

BACKFILL_DATE_CHUNKS = r"""
WITH r AS (SELECT tag_webid, min(CAST("timestamp" AS DATE)) AS f, max(CAST("timestamp" AS DATE)) AS l
           FROM measurements WHERE "timestamp" IS NOT NULL GROUP BY 1),
k AS (SELECT tag_webid, f, l, unnest(generate_series(0, (l - f) // 60)) AS k FROM r)
SELECT tag_webid, f + CAST(k * 60 AS INTEGER) AS chunk_start,
       least(f + CAST(k * 60 + 59 AS INTEGER), l) AS chunk_end FROM k
"""

POINT_TYPE_CATALOG = r"""
SELECT CASE WHEN descriptor IS NULL OR trim(descriptor) = '' THEN 'Unknown'
            ELSE split_part(trim(descriptor), ' ', 1) END AS point_type,
       COALESCE(trim(engineering_units), '') AS engineering_units, count(*) AS count_points
FROM pi_points GROUP BY ALL
ORDER BY count_points DESC, point_type, engineering_units
"""

ASSET_HIERARCHY = r"""
WITH RECURSIVE nodes AS (SELECT DISTINCT * FROM asset_elements WHERE element_webid IS NOT NULL),
walk AS (
  SELECT element_webid, name, '' AS parent_webid, CAST(0 AS BIGINT) AS depth,
         '\' || name AS path, element_webid AS root_webid
  FROM nodes WHERE parent_webid IS NULL OR parent_webid = ''
  UNION ALL
  SELECT n.element_webid, n.name, n.parent_webid, w.depth + 1, w.path || '\' || n.name, w.root_webid
  FROM nodes n JOIN walk w ON n.parent_webid = w.element_webid
  WHERE w.depth < 64)
SELECT * FROM walk
"""

_FRAMES = r"""
frames AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY event_frame_webid ORDER BY ingestion_timestamp DESC) AS fr
  FROM event_frames) WHERE fr = 1)
"""

EVENT_FRAMES_INGEST = "WITH" + _FRAMES + r"""
SELECT event_frame_webid, name, template_name, start_time, end_time, end_time IS NULL AS is_open,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
       primary_element_webid, severity, ingestion_timestamp
FROM frames
"""

EVENT_FRAMES_IN_RANGE = "WITH" + _FRAMES + r"""
SELECT event_frame_webid, start_time, end_time, primary_element_webid FROM frames
WHERE start_time IS NOT NULL AND start_time < TIMESTAMP '2024-02-08'
  AND (end_time IS NULL OR end_time > TIMESTAMP '2024-02-01')
"""

EVENT_FRAME_REFERENCES = "WITH" + _FRAMES + r"""
SELECT event_frame_webid, primary_element_webid AS element_webid, 'primary' AS relation
FROM frames WHERE primary_element_webid IS NOT NULL
UNION
SELECT DISTINCT event_frame_webid, e AS element_webid, 'referenced' AS relation FROM (
  SELECT event_frame_webid, primary_element_webid, unnest(referenced_element_webids) AS e FROM frames)
WHERE e IS NOT NULL AND e IS DISTINCT FROM primary_element_webid
"""

EVENT_FRAME_TAG_STATISTICS = "WITH" + _GOOD_POINTS + "," + _FRAMES + r"""
SELECT f.event_frame_webid, p.tag_webid, count(*) AS point_count, min(p.value) AS minimum,
       max(p.value) AS maximum, avg(p.value) AS average
FROM frames f JOIN pi_points t ON t.element_webid = f.primary_element_webid
JOIN pts p ON p.tag_webid = t.point_webid AND p.ts >= f.start_time AND p.ts <= f.end_time
WHERE f.start_time IS NOT NULL AND f.end_time IS NOT NULL
GROUP BY ALL
"""

TAG_RECORDED_AT_FRAME_START = "WITH" + _GOOD_POINTS + "," + _FRAMES + r""",
probes AS (
  SELECT f.event_frame_webid, t.point_webid AS tag_webid, f.start_time AS probe_time
  FROM frames f JOIN pi_points t ON t.element_webid = f.primary_element_webid
  WHERE f.start_time IS NOT NULL)
SELECT q.event_frame_webid, q.tag_webid, q.probe_time, p.ts AS point_time, p.value
FROM probes q ASOF LEFT JOIN pts p ON q.tag_webid = p.tag_webid AND q.probe_time >= p.ts
"""

EVENT_FRAME_ATTRIBUTE_ROWS = "WITH" + _FRAMES + r"""
SELECT f.event_frame_webid, j.key AS attribute,
       CASE WHEN j.type = 'VARCHAR' THEN json_extract_string(j.value, '$')
            WHEN j.type = 'NULL' THEN ''
            ELSE CAST(j.value AS VARCHAR) END AS value
FROM frames f, json_each(f.attributes) j
WHERE json_valid(f.attributes) AND json_type(f.attributes) = 'OBJECT'
"""

EVENT_FRAME_ATTRIBUTE_PATHS = "WITH" + _FRAMES + r"""
SELECT event_frame_webid,
  CASE WHEN json_type(attributes, '$.Batch.id') = 'VARCHAR' THEN json_extract_string(attributes, '$.Batch.id') END AS batch_id,
  CASE WHEN json_type(attributes, '$.Batch.yield') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
       THEN CAST(json_extract(attributes, '$.Batch.yield') AS DOUBLE) END AS batch_yield,
  CASE WHEN json_type(attributes, '$."Peak Value"') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT')
       THEN CAST(json_extract(attributes, '$."Peak Value"') AS DOUBLE) END AS peak_value,
  CASE WHEN json_type(attributes, '$.Shift') = 'VARCHAR' THEN json_extract_string(attributes, '$.Shift') END AS shift
FROM frames
"""

# Stops are ordered by start; a stop adds what lies after the latest end so far.
ASSET_DOWNTIME_ROLLUP = "WITH RECURSIVE" + _FRAMES + ", tree AS (" + ASSET_HIERARCHY + r"""),
above AS (
  SELECT element_webid, element_webid AS ancestor, parent_webid AS next FROM tree
  UNION ALL
  SELECT a.element_webid, t.element_webid, t.parent_webid FROM above a JOIN tree t ON t.element_webid = a.next),
stops AS (
  SELECT a.ancestor AS element_webid, event_frame_webid, epoch_us(start_time) AS s,
    epoch_us(coalesce(end_time, (SELECT max(ingestion_timestamp) FROM event_frames))) AS e
  FROM frames f JOIN above a ON a.element_webid = f.primary_element_webid
  WHERE template_name = 'Downtime' AND start_time IS NOT NULL),
added AS (
  SELECT element_webid, greatest(0, e - greatest(s, coalesce(max(e) OVER (
    PARTITION BY element_webid ORDER BY s, e, event_frame_webid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s))) AS us
  FROM stops WHERE e >= s)
SELECT element_webid, any_value(name) AS name, any_value(depth) AS depth, count(*) AS frame_count,
  CAST(sum(us) AS DOUBLE) / 3.6e9 AS downtime_hours
FROM added JOIN tree USING (element_webid) GROUP BY element_webid
"""
