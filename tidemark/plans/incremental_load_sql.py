"""Reference SQL of the incremental load."""

from tidemark.plans.chat_sql import CHAT_MESSAGES_CURRENT
from tidemark.plans.crm_sql import CRM_OBJECTS_CURRENT
from tidemark.plans.surveys_sql import SURVEY_RESPONSES_CURRENT


def _changes(table: str, current: str, keys: tuple[str, ...]) -> str:
    same_key = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    return f"""
SELECT '{table}' AS table_name, concat_ws('/', {", ".join("a." + k for k in keys)}) AS record_key,
  CAST(CASE WHEN a IS DISTINCT FROM b THEN 2 ELSE 1 END AS INTEGER) AS changed_in_run
FROM ({current}) a LEFT JOIN (
  WITH {table} AS (SELECT * FROM main.{table} WHERE fetched_at < TIMESTAMP '2024-03-01')
  SELECT * FROM ({current})) b ON {same_key}
"""


CHANGED_RECORDS = "UNION ALL".join([
    _changes("crm_changes", CRM_OBJECTS_CURRENT, ("object_type", "id")),
    _changes("chat_messages", CHAT_MESSAGES_CURRENT, ("channel_id", "id")),
    _changes("survey_responses", SURVEY_RESPONSES_CURRENT, ("id",))])
