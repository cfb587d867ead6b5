"""Survey responses from an incremental bulk feed, with nested answers.

A response is re-read as it changes (a partial response later completed);
the current version is the one with the latest ``date_modified``, whose text
comes either as 'yyyy-MM-dd HH:mm:ss' (UTC) or as ISO text with an offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.coerce import to_double, utc_instant
from tidemark.operators.cdc import latest_per_key, split_rejected
from tidemark.operators.incremental import advance_cursors, balance
from tidemark.operators.medians import with_medians
from tidemark.operators.merge import KeyedState, merge_batch, rebuild_touched
from tidemark.tables import read_table


def response_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) response rows with the ``modified`` instant."""
    staged = raw.withColumn("modified", utc_instant("date_modified"))
    return split_rejected(staged, {
        "missing id": F.col("id").isNull(),
        "unreadable date_modified": F.col("modified").isNull(),
    })


def current_responses(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every response (SCD type 1 by modification time)."""
    accepted, _ = response_feed(read_table(spark, root, "survey_responses"))
    return latest_per_key(accepted, ["id"], [F.col("modified")])


def _answered_questions():
    per_page = lambda p: F.size(F.filter(F.coalesce(p["questions"], F.array()),
                                         lambda q: F.coalesce(F.size(q["answers"]), F.lit(0)) > 0))
    return F.aggregate(F.transform(F.coalesce(F.col("pages"), F.array()), per_page),
                       F.lit(0), lambda acc, x: acc + x).cast("int")


def survey_responses_current(spark: SparkSession, root: str) -> DataFrame:
    """One row per response id: its latest version with typed times."""
    return current_responses(spark, root).select(*response_fields())


def response_fields() -> list[Column]:
    """The columns of ``survey_responses_current``, over rows of the response state."""
    return [*map(F.col, ("id", "survey_id", "collector_id", "response_status")),
            utc_instant("date_created").alias("date_created"), F.col("modified").alias("date_modified"),
            F.col("total_time"), _answered_questions().alias("answered_questions")]


# Stored responses: the latest modification wins per response id.
RESPONSE_STATE = KeyedState(keys=("id",), order=("modified",))


def write_responses(raw: DataFrame, responses: str, log: str, answers_target: str,
                    quarantine: str, batch_id: str) -> None:
    """Apply a batch of raw responses: quarantine unreadable dates, upsert the
    response table, and rebuild the answers of the responses it touches."""
    accepted, rejected = response_feed(raw)
    rejected.write.mode("append").parquet(quarantine)
    merge_batch(accepted, responses, RESPONSE_STATE)

    def build(rows: DataFrame) -> DataFrame:
        return answers(latest_per_key(rows, ["id"], [F.col("modified")])).withColumn(
            "id", F.col("response_id"))

    rebuild_touched(accepted, log, answers_target, RESPONSE_STATE, build, batch_id)


def survey_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Response rows set aside for an unreadable modification time."""
    _, rejected = response_feed(read_table(spark, root, "survey_responses"))
    return rejected


def answers(current: DataFrame) -> DataFrame:
    """One row per answer: pages -> questions -> answers with parent keys."""
    pages = current.select(F.col("id").alias("response_id"), "survey_id",
                           F.explode("pages").alias("__p"))
    qs = pages.select("response_id", "survey_id", F.col("__p.id").alias("page_id"),
                      F.explode("__p.questions").alias("__q"))
    ans = qs.select("response_id", "survey_id", "page_id", F.col("__q.id").alias("question_id"),
                    F.posexplode("__q.answers").alias("answer_index", "__a"))
    return ans.select("response_id", "survey_id", "page_id", "question_id",
                      F.col("answer_index").cast("int").alias("answer_index"),
                      F.col("__a.choice_id").alias("choice_id"), F.col("__a.row_id").alias("row_id"),
                      F.col("__a.text").alias("text"))


def survey_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every answer of every current response with its response, page and question."""
    return answers(current_responses(spark, root))


def survey_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per question: answered and skipped counts, choice counts and shares, and
    statistics of numeric answers."""
    cur = current_responses(spark, root)
    totals = cur.groupBy("survey_id").agg(F.count(F.lit(1)).alias("__total"))
    questions = read_table(spark, root, "survey_questions").select("question_id", "survey_id")
    ans = answers(cur)
    num = to_double("text")
    per_q = ans.groupBy("survey_id", "question_id").agg(
        F.count_distinct("response_id").alias("answered"),
        F.min(num).alias("num_min"), F.max(num).alias("num_max"), F.avg(num).alias("num_mean"),
        F.stddev_samp(num).alias("num_stddev"))
    per_q = with_medians(per_q, ans.withColumn("num_median", num), ["survey_id", "question_id"], ["num_median"])
    base = questions.join(totals, "survey_id", "left").join(per_q, ["survey_id", "question_id"], "left")
    base = base.select(
        "survey_id", "question_id", F.coalesce("answered", F.lit(0)).cast("long").alias("answered"),
        (F.coalesce("__total", F.lit(0)) - F.coalesce("answered", F.lit(0))).cast("long").alias("skipped"),
        "num_min", "num_max", "num_mean", "num_median", "num_stddev")
    summary = base.select(
        "question_id", F.lit(None).cast("string").alias("choice_id"),
        F.lit(None).cast("string").alias("row_id"), "answered", "skipped",
        F.lit(None).cast("long").alias("choice_count"), F.lit(None).cast("double").alias("choice_share"),
        "num_min", "num_max", "num_mean", "num_median", "num_stddev")
    chosen = ans.filter(F.col("choice_id").isNotNull()).groupBy(
        "survey_id", "question_id", "choice_id", "row_id").agg(
        F.count_distinct("response_id").alias("choice_count"))
    choices = chosen.join(base.select("survey_id", "question_id", "answered", "skipped"),
                          ["survey_id", "question_id"]).select(
        "question_id", "choice_id", "row_id", "answered", "skipped", "choice_count",
        (F.col("choice_count") / F.col("answered")).alias("choice_share"),
        *[F.lit(None).cast("double").alias(c) for c in
          ("num_min", "num_max", "num_mean", "num_median", "num_stddev")])
    return summary.unionByName(choices)


def survey_cursor_advance(spark: SparkSession, root: str,
                          old_cursor: dt.datetime = dt.datetime(2024, 2, 1), failed_count: int = 3) -> DataFrame:
    """One read cursor per survey; a survey whose read failed keeps its old one.

    The stand-in run state: every survey starts at ``old_cursor`` and the
    ``failed_count`` smallest survey ids failed.
    """
    surveys = read_table(spark, root, "survey_questions").select("survey_id").distinct()
    failed = surveys.orderBy("survey_id").limit(failed_count).withColumn("__f", F.lit(True))
    scopes = surveys.join(F.broadcast(failed), "survey_id", "left").select(
        "survey_id", F.lit(old_cursor.replace(tzinfo=dt.timezone.utc)).alias("__old"),
        F.coalesce("__f", F.lit(False)).alias("__failed"))
    rows = read_table(spark, root, "survey_responses").select(
        "survey_id", utc_instant("date_modified").alias("__c")).filter(F.col("__c").isNotNull())
    return advance_cursors(scopes, "survey_id", "__old", rows, "__c", "__failed")


def recent_surveys_consolidate(spark: SparkSession, root: str, newest: int = 50) -> DataFrame:
    """Current responses of the most recently changed surveys, with their scope."""
    cur = current_responses(spark, root)
    last = cur.groupBy("survey_id").agg(F.max("modified").alias("__last"))
    top = last.orderBy(F.col("__last").desc(), "survey_id").limit(newest).select("survey_id")
    return cur.join(F.broadcast(top), "survey_id", "left_semi").select(
        "survey_id", "id", "response_status", F.col("modified").alias("date_modified"))


def survey_task_balance(spark: SparkSession, root: str, tasks: int = 8) -> DataFrame:
    """Surveys spread over read tasks by expected response count."""
    surveys = read_table(spark, root, "survey_questions").select("survey_id").distinct()
    counts = read_table(spark, root, "survey_responses").groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("weight"))
    parents = surveys.join(counts, "survey_id", "left")
    return balance(parents, "survey_id", "weight", tasks).select("survey_id", "weight", "task")
