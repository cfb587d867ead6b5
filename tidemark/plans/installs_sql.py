"""Reference SQL of the install reports."""

INSTALL_RETENTION = """
WITH reports AS (
  SELECT * FROM install_reports
  QUALIFY row_number() OVER (PARTITION BY app_id, report, install_id, event_time, event_name
                             ORDER BY exported_at DESC) = 1),
installs AS (
  SELECT app_id, install_id, CAST(event_time AS DATE) AS install_date,
    coalesce(nullif(media_source, ''), 'organic') AS media_source
  FROM reports WHERE report IN ('installs_report', 'organic_installs_report')
  QUALIFY row_number() OVER (PARTITION BY app_id, install_id
                             ORDER BY event_time, report = 'installs_report' DESC, event_name) = 1),
visits AS (
  SELECT DISTINCT app_id, install_id, CAST(event_time AS DATE) AS day
  FROM reports WHERE report IN ('in_app_events_report', 'organic_in_app_events_report'))
SELECT i.app_id, install_date, media_source, count(DISTINCT i.install_id) AS installs,
  count(*) FILTER (day = install_date + 1) AS retained_day_1,
  count(*) FILTER (day = install_date + 7) AS retained_day_7,
  count(*) FILTER (day = install_date + 30) AS retained_day_30
FROM installs i LEFT JOIN visits v USING (app_id, install_id)
GROUP BY ALL
"""

APP_OVERVIEW = """
WITH reports AS (
  SELECT *, CASE WHEN event_revenue_currency = 'USD' THEN TRY_CAST(event_revenue AS DOUBLE) END AS usd
  FROM install_reports
  QUALIFY row_number() OVER (PARTITION BY app_id, report, install_id, event_time, event_name
                             ORDER BY exported_at DESC) = 1),
apps AS (SELECT DISTINCT app.app_id, app.app_name, app.platform, app.status, app.time_zone
         FROM landed_records WHERE app IS NOT NULL),
totals AS (
  SELECT app_id,
    count(DISTINCT install_id) FILTER (report IN ('installs_report', 'organic_installs_report')) AS installs,
    count(DISTINCT install_id) FILTER (report = 'organic_installs_report') AS organic_installs,
    count(DISTINCT install_id) FILTER (report IN ('uninstall_events_report', 'organic_uninstall_events_report')) AS uninstalls,
    sum(usd) AS revenue_usd,
    max(event_time) FILTER (report IN ('in_app_events_report', 'organic_in_app_events_report')) AS used_at
  FROM reports GROUP BY app_id)
SELECT app_id, a.app_id IS NOT NULL AS is_listed, app_name, platform, status, coalesce(installs, 0) AS installs,
  coalesce(organic_installs, 0) AS organic_installs, coalesce(uninstalls, 0) AS uninstalls,
  coalesce(revenue_usd, 0) AS revenue_usd,
  CAST(timezone(coalesce(time_zone, 'UTC'), timezone('UTC', used_at)) AS DATE) AS last_used
FROM apps a FULL JOIN totals t USING (app_id)
"""
