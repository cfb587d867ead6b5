"""DuckDB SQL stating what the survey jobs return."""

_CURRENT = r"""
s AS (SELECT *, CAST(TRY_CAST(date_modified AS TIMESTAMPTZ) AS TIMESTAMP) AS modified FROM survey_responses),
ok AS (SELECT * FROM s WHERE id IS NOT NULL AND modified IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY modified DESC,
          survey_id DESC NULLS LAST, collector_id DESC NULLS LAST, response_status DESC NULLS LAST,
          date_created DESC NULLS LAST, date_modified DESC NULLS LAST, total_time DESC NULLS LAST,
          ip_address DESC NULLS LAST, custom_variables DESC NULLS LAST, fetched_at DESC) AS rn
        FROM ok) WHERE rn = 1)
"""

_ANSWERS = r""",
pg AS (SELECT id AS response_id, survey_id, unnest(pages) AS p FROM cur),
qs AS (SELECT response_id, survey_id, p.id AS page_id, unnest(p.questions) AS q FROM pg),
an AS (SELECT response_id, survey_id, page_id, q.id AS question_id, q.answers AS a,
              unnest(range(len(q.answers))) AS i FROM qs WHERE q.answers IS NOT NULL),
ans AS (SELECT response_id, survey_id, page_id, question_id, CAST(i AS INTEGER) AS answer_index,
               a[i + 1].choice_id AS choice_id, a[i + 1].row_id AS row_id, a[i + 1].text AS text FROM an)
"""

SURVEY_RESPONSES_CURRENT = "WITH" + _CURRENT + r"""
SELECT id, survey_id, collector_id, response_status,
       CAST(TRY_CAST(date_created AS TIMESTAMPTZ) AS TIMESTAMP) AS date_created, modified AS date_modified,
       total_time,
       CAST(COALESCE(list_sum(list_transform(pages, lambda p: len(list_filter(p.questions,
            lambda q: COALESCE(len(q.answers), 0) > 0)))), 0) AS INTEGER) AS answered_questions
FROM cur
"""

SURVEY_ANSWERS = "WITH" + _CURRENT + _ANSWERS + "SELECT * FROM ans"

SURVEY_ROLLUP = "WITH" + _CURRENT + _ANSWERS + r""",
tot AS (SELECT survey_id, count(*) AS n FROM cur GROUP BY 1),
numed AS (SELECT *, CASE WHEN regexp_full_match(trim(text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN CAST(trim(text) AS DOUBLE) END AS num FROM ans),
perq AS (SELECT survey_id, question_id, count(DISTINCT response_id) AS answered, min(num) AS num_min,
                max(num) AS num_max, avg(num) AS num_mean, median(num) AS num_median,
                stddev_samp(num) AS num_stddev FROM numed GROUP BY 1, 2),
base AS (SELECT q.survey_id, q.question_id, COALESCE(p.answered, 0) AS answered,
                COALESCE(t.n, 0) - COALESCE(p.answered, 0) AS skipped,
                p.num_min, p.num_max, p.num_mean, p.num_median, p.num_stddev
         FROM survey_questions q LEFT JOIN tot t ON t.survey_id = q.survey_id
         LEFT JOIN perq p ON p.survey_id = q.survey_id AND p.question_id = q.question_id),
ch AS (SELECT survey_id, question_id, choice_id, row_id, count(DISTINCT response_id) AS cnt
       FROM ans WHERE choice_id IS NOT NULL GROUP BY ALL)
SELECT question_id, NULL AS choice_id, NULL AS row_id, answered, skipped, NULL AS choice_count,
       NULL AS choice_share, num_min, num_max, num_mean, num_median, num_stddev FROM base
UNION ALL
SELECT ch.question_id, ch.choice_id, ch.row_id, b.answered, b.skipped, ch.cnt, ch.cnt / b.answered,
       NULL, NULL, NULL, NULL, NULL
FROM ch JOIN base b ON b.survey_id = ch.survey_id AND b.question_id = ch.question_id
"""

SURVEY_CURSOR_ADVANCE = r"""
WITH s AS (SELECT DISTINCT survey_id FROM survey_questions),
f AS (SELECT survey_id FROM s ORDER BY survey_id LIMIT 3),
r AS (SELECT survey_id, CAST(TRY_CAST(date_modified AS TIMESTAMPTZ) AS TIMESTAMP) AS m FROM survey_responses),
agg AS (SELECT survey_id, count(*) AS n, max(m) AS top FROM r WHERE m > TIMESTAMP '2024-02-01' GROUP BY 1)
SELECT s.survey_id,
       CASE WHEN f.survey_id IS NOT NULL THEN TIMESTAMP '2024-02-01'
            ELSE COALESCE(agg.top, TIMESTAMP '2024-02-01') END AS cursor,
       CASE WHEN f.survey_id IS NOT NULL THEN 0 ELSE COALESCE(agg.n, 0) END AS rows_read,
       f.survey_id IS NOT NULL AS failed
FROM s LEFT JOIN f ON f.survey_id = s.survey_id LEFT JOIN agg ON agg.survey_id = s.survey_id
"""

RECENT_SURVEYS_CONSOLIDATE = "WITH" + _CURRENT + r""",
top AS (SELECT survey_id FROM cur GROUP BY 1 ORDER BY max(modified) DESC, survey_id LIMIT 50)
SELECT survey_id, id, response_status, modified AS date_modified FROM cur WHERE survey_id IN (SELECT survey_id FROM top)
"""
