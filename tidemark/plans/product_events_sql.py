"""DuckDB SQL stating what the product-event jobs return."""

_EVENTS = r"""
ok AS (SELECT file_name, line_number, line FROM {src}
       WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
         AND json_type(line, '$.event') = 'VARCHAR'
         AND json_type(line, '$.properties.time') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')),
ex AS (SELECT *, json_extract_string(line, '$.properties."$insert_id"') AS insert_id FROM ok),
dd AS (SELECT file_name, line_number, line, insert_id FROM (
         SELECT *, row_number() OVER (PARTITION BY insert_id ORDER BY file_name, line_number) AS rn
         FROM ex WHERE insert_id IS NOT NULL) WHERE rn = 1
       UNION ALL SELECT file_name, line_number, line, insert_id FROM ex WHERE insert_id IS NULL),
ev AS (SELECT file_name, line_number, insert_id,
         json_extract_string(line, '$.event') AS event,
         lower(trim(json_extract_string(line, '$.event'))) AS event_name,
         make_timestamp(CAST(round(CAST(json_extract(line, '$.properties.time') AS DOUBLE) * 1e6) AS BIGINT)) AS event_time,
         CAST(make_timestamp(CAST(round(CAST(json_extract(line, '$.properties.time') AS DOUBLE) * 1e6) AS BIGINT)) AS DATE) AS date,
         json_extract_string(line, '$.properties.distinct_id') AS user_id,
         json_extract_string(line, '$.properties.session_id') AS session_id,
         json_extract_string(line, '$.properties."$browser"') AS browser,
         json_extract_string(line, '$.properties."$os"') AS os,
         json_extract_string(line, '$.properties.mp_country_code') AS country,
         json_extract_string(line, '$.properties."$current_url"') AS current_url,
         json_extract_string(line, '$.properties.utm_source') AS utm_source,
         json_extract_string(line, '$.properties.utm_medium') AS utm_medium,
         json_extract_string(line, '$.properties.device_category') AS device_category,
         json_extract_string(line, '$.properties.language') AS language,
         json_extract_string(line, '$.properties.page_title') AS page_title,
         json_extract_string(line, '$.properties.item_id') AS item_id,
         json_extract_string(line, '$.properties.item_name') AS item_name,
         json_extract_string(line, '$.properties.promotion_name') AS promotion_name,
         TRY_CAST(json_extract(line, '$.properties.quantity') AS DOUBLE) AS quantity,
         TRY_CAST(json_extract(line, '$.properties.revenue') AS DOUBLE) AS revenue,
         TRY_CAST(json_extract(line, '$.properties.engagement_time_msec') AS DOUBLE) AS engagement_time_msec
       FROM dd)
"""

_SESSIONS = r""",
sess AS (SELECT user_id, session_id,
           count(*) FILTER (WHERE event_name = 'page viewed') >= 2
             OR COALESCE(sum(engagement_time_msec), 0) >= 10000
             OR count(*) FILTER (WHERE event_name = 'purchase') > 0 AS engaged,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds,
           arg_min(current_url, (event_time, insert_id, current_url)) AS first_url,
           CAST(min(event_time) AS DATE) AS session_date,
           count(*) FILTER (WHERE event_name IN ('purchase', 'sign up')) AS key_events,
           COALESCE(sum(CASE WHEN event_name = 'purchase' THEN COALESCE(revenue, 0) END), 0) AS revenue
         FROM ev GROUP BY 1, 2),
firsts AS (SELECT user_id, min(date) AS first_date FROM ev GROUP BY 1),
en AS (SELECT ev.*, s.engaged, s.seconds, f.first_date FROM ev
       LEFT JOIN sess s ON s.user_id IS NOT DISTINCT FROM ev.user_id AND s.session_id IS NOT DISTINCT FROM ev.session_id
       LEFT JOIN firsts f ON f.user_id IS NOT DISTINCT FROM ev.user_id)
"""

_PATH = r"""CASE WHEN {u} IS NOT NULL THEN COALESCE(NULLIF(regexp_extract({u},
  '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1), ''), '/') END"""


def with_events(body: str, sessions: bool = False, src: str = "product_events") -> str:
    """A query over ``ev``, the typed events; ``body`` goes on after its CTE."""
    return "WITH" + _EVENTS.format(src=src) + (_SESSIONS if sessions else "") + body


PRODUCT_EVENTS_INGEST = with_events(r""",
cp AS (SELECT d.file_name, d.line_number,
         map_from_entries(list({'k': j.key, 'v': CASE WHEN j.type = 'VARCHAR' THEN json_extract_string(j.value, '$')
                                                    WHEN j.type = 'NULL' THEN NULL
                                                    ELSE CAST(j.value AS VARCHAR) END})) AS m
       FROM dd d, json_each(d.line, '$.properties') j
       WHERE j.key NOT IN ('time', 'distinct_id', '$insert_id') GROUP BY ALL)
SELECT insert_id, event, event_time, user_id AS distinct_id, browser, os, country, current_url,
       COALESCE(cp.m, MAP {}) AS custom_properties
FROM ev LEFT JOIN cp ON cp.file_name = ev.file_name AND cp.line_number = ev.line_number
""")

TRAFFIC_BY_COUNTRY = with_events(r"""
SELECT date, country, count(DISTINCT user_id) AS active_users, count(DISTINCT (user_id, session_id)) AS sessions,
       count(*) FILTER (WHERE event_name = 'page viewed') AS page_views
FROM ev GROUP BY ALL
""")

USER_ACQUISITION = with_events(r"""
SELECT date, utm_source AS source, utm_medium AS medium, count(DISTINCT (user_id, session_id)) AS sessions,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN date = first_date THEN user_id END) AS new_users,
       count(DISTINCT CASE WHEN engaged THEN (user_id, session_id) END) / count(DISTINCT (user_id, session_id)) AS engagement_rate
FROM en GROUP BY ALL
""", sessions=True)

EVENTS_SUMMARY = with_events(r"""
SELECT date, event_name, count(*) AS event_count, count(DISTINCT user_id) AS active_users FROM ev GROUP BY ALL
""")

PAGE_PERFORMANCE = with_events(r""",
v AS (SELECT *, """ + _PATH.format(u="current_url") + r""" AS page_path FROM en WHERE event_name = 'page viewed'),
pv AS (SELECT date, page_path, page_title, count(*) AS page_views FROM v GROUP BY ALL),
ss AS (SELECT DISTINCT date, page_path, page_title, user_id, session_id, seconds, engaged FROM v),
sp AS (SELECT date, page_path, page_title, avg(seconds) AS average_session_duration,
              avg(CASE WHEN engaged THEN 0.0 ELSE 1.0 END) AS bounce_rate FROM ss GROUP BY ALL)
SELECT pv.*, sp.average_session_duration, sp.bounce_rate FROM pv LEFT JOIN sp
  ON sp.date = pv.date AND sp.page_path IS NOT DISTINCT FROM pv.page_path
 AND sp.page_title IS NOT DISTINCT FROM pv.page_title
""", sessions=True)

DEVICE_BREAKDOWN = with_events(r"""
SELECT date, device_category, browser, count(DISTINCT user_id) AS active_users,
       count(DISTINCT (user_id, session_id)) AS sessions,
       count(DISTINCT CASE WHEN engaged THEN (user_id, session_id) END) / count(DISTINCT (user_id, session_id)) AS engagement_rate
FROM en GROUP BY ALL
""", sessions=True)

LANDING_PAGE_PERFORMANCE = with_events(r"""
SELECT session_date AS date, """ + _PATH.format(u="first_url") + r""" AS landing_page,
       count(*) AS sessions, count(DISTINCT s.user_id) AS active_users,
       count(DISTINCT CASE WHEN session_date = f.first_date THEN s.user_id END) AS new_users,
       sum(key_events) AS key_events, sum(revenue) AS total_revenue
FROM sess s LEFT JOIN firsts f ON f.user_id IS NOT DISTINCT FROM s.user_id GROUP BY ALL
""", sessions=True)

ECOMMERCE_PURCHASES = with_events(r"""
SELECT date, item_name, item_id,
  CAST(COALESCE(sum(CASE WHEN event_name = 'product viewed' THEN COALESCE(quantity, 1) END), 0) AS BIGINT) AS items_viewed,
  CAST(COALESCE(sum(CASE WHEN event_name = 'add to cart' THEN COALESCE(quantity, 1) END), 0) AS BIGINT) AS items_added_to_cart,
  CAST(COALESCE(sum(CASE WHEN event_name = 'purchase' THEN COALESCE(quantity, 1) END), 0) AS BIGINT) AS items_purchased,
  COALESCE(sum(CASE WHEN event_name = 'purchase' THEN COALESCE(revenue, 0) END), 0) AS item_revenue
FROM ev WHERE item_id IS NOT NULL GROUP BY ALL
""")

PURCHASE_JOURNEY = with_events(r"""
SELECT date, event_name, count(DISTINCT user_id) AS active_users, count(*) AS event_count FROM ev
WHERE event_name IN ('session start', 'product viewed', 'add to cart', 'checkout started', 'purchase')
GROUP BY ALL
""")

CHECKOUT_JOURNEY = with_events(r"""
SELECT date, event_name, count(DISTINCT user_id) AS active_users, count(*) AS event_count FROM ev
WHERE event_name IN ('add to cart', 'checkout started', 'purchase')
GROUP BY ALL
""")

PROMOTIONS_PERFORMANCE = with_events(r"""
SELECT date, promotion_name,
  count(*) FILTER (WHERE event_name = 'promotion viewed') AS items_viewed_in_promotion,
  count(*) FILTER (WHERE event_name = 'promotion clicked') AS items_clicked_in_promotion,
  COALESCE(sum(CASE WHEN event_name = 'purchase' THEN COALESCE(revenue, 0) END), 0) AS item_revenue
FROM ev WHERE promotion_name IS NOT NULL GROUP BY ALL
""")

USER_RETENTION = with_events(r"""
SELECT date, CASE WHEN date = first_date THEN 'new' ELSE 'returning' END AS new_vs_returning,
       count(DISTINCT user_id) AS active_users, count(DISTINCT (user_id, session_id)) AS sessions,
       count(DISTINCT CASE WHEN engaged THEN (user_id, session_id) END) / count(DISTINCT (user_id, session_id)) AS engagement_rate
FROM en GROUP BY ALL
""", sessions=True)

DEMOGRAPHIC_DETAILS = with_events(r"""
SELECT date, language, country, count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN date = first_date THEN user_id END) AS new_users,
       count(DISTINCT CASE WHEN engaged THEN (user_id, session_id) END) AS engaged_sessions
FROM en GROUP BY ALL
""", sessions=True)

TECH_DETAILS = with_events(r"""
SELECT date, browser, os AS operating_system, count(DISTINCT user_id) AS active_users,
       count(DISTINCT (user_id, session_id)) AS sessions,
       count(DISTINCT CASE WHEN engaged THEN (user_id, session_id) END) / count(DISTINCT (user_id, session_id)) AS engagement_rate
FROM en GROUP BY ALL
""", sessions=True)

CUSTOM_EVENT_REPORT = with_events(r"""
SELECT date, country, event_name, count(*) AS event_count, count(DISTINCT user_id) AS active_users,
       COALESCE(sum(COALESCE(revenue, 0)), 0) AS revenue
FROM ev WHERE date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND country IN ('DE', 'FR', 'US')
GROUP BY ALL HAVING count(*) >= 5
""")

_TRAFFIC = r"""
SELECT date, country, count(DISTINCT user_id) AS active_users, count(DISTINCT (user_id, session_id)) AS sessions,
       count(*) FILTER (WHERE event_name = 'page viewed') AS page_views
FROM {src} GROUP BY ALL
"""

REPORT_RESTATEMENT = r"""
SELECT * FROM (""" + with_events(_TRAFFIC.format(src="ev"),
                               src="(SELECT * FROM product_events WHERE file_name < 'export/2024-03-21')") + r""")
WHERE date NOT BETWEEN DATE '2024-03-18' AND DATE '2024-03-20'
UNION ALL
SELECT * FROM (""" + with_events(_TRAFFIC.format(src="ev")) + r""")
WHERE date BETWEEN DATE '2024-03-18' AND DATE '2024-03-20'
"""

CUSTOM_PROPERTY_KEY_NAMES = r"""
WITH k AS (SELECT DISTINCT unnest(json_keys(line, '$.properties')) AS key FROM product_events
           WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
             AND json_type(line, '$.properties') = 'OBJECT'),
s AS (SELECT key, trim(regexp_replace(lower(regexp_replace(regexp_replace(key, '([a-z0-9])([A-Z])', '\1_\2', 'g'),
                 '[^A-Za-z0-9]', '_', 'g')), '_+', '_', 'g'), '_') AS snake_key FROM k)
SELECT key, snake_key, count(*) OVER (PARTITION BY snake_key) >= 2 AS collides FROM s
"""
