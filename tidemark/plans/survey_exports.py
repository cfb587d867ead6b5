"""Flat survey response exports (zipped JSON) and their normalisation.

An export record holds response metadata either at the top level or inside
``values``, the response id either as ``responseId`` or as
``values._recordId``, and one entry per answer in ``values``, with the chosen
label in ``labels``, the row of a matrix in ``rows`` and free text in
``<answer>_TEXT``.  The first answer to a question stands under the question's
id, further ones under ``<question>#2``, ``<question>#3`` and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.coerce import utc_instant
from tidemark.sources.files import read_zip_exports
from tidemark.tables import read_table

RECORD_SCHEMA = ("struct<responseId: string, surveyId: string, recordedDate: string, status: string, "
                 "values: map<string, string>, labels: map<string, string>, rows: map<string, string>>")
# Keys of ``values`` that are response metadata rather than answers.
METADATA_KEYS = ("_recordId", "recordedDate", "status", "startDate", "endDate", "finished",
                 "progress", "duration", "surveyId", "userLanguage", "distributionChannel", "ipAddress",
                 "locationLatitude", "locationLongitude", "recipientFirstName", "recipientLastName",
                 "recipientEmail", "externalDataReference")


def normalize_responses(records: DataFrame, record: str = "record") -> DataFrame:
    """One row per response with metadata resolved and an ``answers`` map of
    answer -> (choice_text, choice_id, text_entry, row_id).

    A value with a label is a choice; one without is the text that was entered."""
    r = F.from_json(record, RECORD_SCHEMA)
    parsed = records.select("source_file", r.alias("r"))
    vals = F.col("r.values")
    labels = F.col("r.labels")
    # A question may have a value, a text beside it, or the text alone.
    questions = F.array_distinct(F.transform(
        F.filter(F.map_keys(vals), lambda k: ~k.isin(*METADATA_KEYS)), lambda k: F.regexp_replace(k, "_TEXT$", "")))
    answers = F.map_from_arrays(questions, F.transform(questions, lambda q: F.struct(
        labels[q].alias("choice_text"), F.when(labels[q].isNotNull(), vals[q]).alias("choice_id"),
        F.nullif(F.coalesce(vals[F.concat(q, F.lit("_TEXT"))], F.when(labels[q].isNull(), vals[q])), F.lit("")).alias("text_entry"),
        F.col("r.rows")[q].alias("row_id"))))
    return parsed.select(
        F.coalesce("r.responseId", vals["_recordId"]).alias("response_id"),
        F.coalesce("r.surveyId", vals["surveyId"]).alias("survey_id"),
        utc_instant(F.coalesce("r.recordedDate", vals["recordedDate"])).alias("recorded_date"),
        F.coalesce("r.status", vals["status"]).alias("status"),
        answers.alias("answers"), "source_file")


def normalized_answers(responses: DataFrame) -> DataFrame:
    """One row per answer of each normalised response, numbered from 1 within its question."""
    scope = ["response_id", "survey_id", "recorded_date", "status"]
    number = F.regexp_extract("answer", r"#(\d+)$", 1)
    return responses.select(*scope, F.explode("answers").alias("answer", "a")).select(
        *scope, F.regexp_replace("answer", r"#\d+$", "").alias("question_id"),
        F.coalesce(number.try_cast("int"), F.lit(1)).alias("answer_number"),
        "a.choice_text", "a.choice_id", "a.text_entry", "a.row_id")


def read_response_exports(spark: SparkSession, paths: str) -> DataFrame:
    """Zipped exports -> normalised answers."""
    return normalized_answers(normalize_responses(read_zip_exports(spark, paths, "responses")))


def answers_with_definitions(spark: SparkSession, root: str, answers: DataFrame) -> DataFrame:
    """Answers joined with their question definitions (heading, family)."""
    qs = read_table(spark, root, "survey_questions").select(
        "question_id", "heading", "family", "subtype")
    return answers.join(qs, "question_id", "left")
