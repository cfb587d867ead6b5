"""Reference SQL of the monthly loads: each run's table is built anew from all rows so far and compared with the one before."""

from tidemark.plans.chat_sql import CHAT_MESSAGES_CURRENT
from tidemark.plans.crm_sql import CRM_OBJECTS_HISTORY
from tidemark.plans.product_events_sql import PRODUCT_EVENTS_INGEST
from tidemark.plans.surveys_sql import SURVEY_RESPONSES_CURRENT

MONTHS = ("2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01", "2024-07-01", "2024-08-01")
LAST_LISTING = """SELECT DISTINCT * EXCLUDE (snapshot_at) FROM chat_channels
WHERE snapshot_at = (SELECT max(snapshot_at) FROM chat_channels)"""
EVENT_DAY = "CAST(regexp_extract(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE)"


def _runs(table: str, arrived: str, result: str, keys: tuple[str, ...]) -> str:
    def until(month: str) -> str:
        return f"(WITH {table} AS (SELECT * FROM main.{table} WHERE {arrived} < DATE '{month}') SELECT * FROM ({result}))"

    same = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, DATE '{start}' AS run_month,
  count(*) FILTER (b.{keys[0]} IS NULL AND a IS NOT NULL) AS inserted,
  count(*) FILTER (a.{keys[0]} IS NOT NULL AND b.{keys[0]} IS NOT NULL AND a IS DISTINCT FROM b) AS updated,
  count(*) FILTER (a.{keys[0]} IS NULL AND b.{keys[0]} IS NOT NULL) AS deleted,
  (SELECT count(*) FROM {until(end)}) AS stored
FROM {until(end)} a FULL JOIN {until(start)} b ON {same}
HAVING EXISTS (FROM main.{table} WHERE {arrived} >= DATE '{start}' AND {arrived} < DATE '{end}')
""" for start, end in zip(MONTHS, MONTHS[1:]))


LOAD_RUN_LOG = " UNION ALL ".join([
    _runs("crm_changes", "fetched_at", CRM_OBJECTS_HISTORY, ("object_type", "id", "valid_from")),
    _runs("chat_messages", "fetched_at", CHAT_MESSAGES_CURRENT, ("channel_id", "id")),
    _runs("survey_responses", "fetched_at", SURVEY_RESPONSES_CURRENT, ("id",)),
    _runs("chat_channels", "snapshot_at", LAST_LISTING, ("channel_id",)),
    _runs("product_events", EVENT_DAY, PRODUCT_EVENTS_INGEST, ("insert_id",))])
