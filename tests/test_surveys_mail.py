import pytest
from pyspark.sql import functions as F

from tidemark.plans import mail as M
from tidemark.plans import mail_sql as MQ
from tidemark.plans import surveys as S
from tidemark.plans import surveys_sql as SQ
from tidemark.streaming import feeds
from tests.oracle import assert_matches

CASES = [
    (S, "survey_responses_current", SQ.SURVEY_RESPONSES_CURRENT),
    (S, "survey_answers", SQ.SURVEY_ANSWERS),
    (S, "survey_rollup", SQ.SURVEY_ROLLUP),
    (S, "survey_cursor_advance", SQ.SURVEY_CURSOR_ADVANCE),
    (S, "recent_surveys_consolidate", SQ.RECENT_SURVEYS_CONSOLIDATE),
    (M, "mail_message_changes", MQ.MAIL_MESSAGE_CHANGES),
    (M, "mail_messages_current", MQ.MAIL_MESSAGES_CURRENT),
    (M, "mail_cursor_replay", MQ.MAIL_CURSOR_REPLAY),
    (M, "mail_threads_current", MQ.MAIL_THREADS_CURRENT),
    (feeds, "mail_log_stream", MQ.MAIL_LOG_STREAM),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_its_sql(spark, root, mod, name, sql):
    assert_matches(getattr(mod, name)(spark, root), root, sql)


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_its_sql_on_odd_rows(spark, odd_root, mod, name, sql):
    assert_matches(getattr(mod, name)(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_task_balance_keeps_every_task_within_the_bound(spark, request, which):
    where = request.getfixturevalue(which)
    out = S.survey_task_balance(spark, where)
    rows = out.collect()
    assert len({r.survey_id for r in rows}) == len(rows)
    assert all(0 <= r.task < 8 for r in rows)
    total = sum(r.weight for r in rows)
    biggest = max(r.weight for r in rows)
    loads = out.groupBy("task").agg(F.sum("weight").alias("w")).collect()
    assert all(r.w <= total / 8 + biggest for r in loads)
    surveys = spark.read.parquet(f"{where}/survey_questions.parquet").select("survey_id").distinct().count()
    assert len(rows) == surveys
