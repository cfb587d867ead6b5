"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tidemark.llm.common import hash_share, stored

WORD = re.compile(r"[\w@$*!]+")
OBFUSCATED = re.compile(r"[^\W\d_][013457@$*!]+[^\W\d_]")
# Characters that stand for letters inside obfuscated words.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
# Forms of address in the singular and plural: English, French, German, Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos "
    "du dich dir dein deine ihr euch tú ti tus usted ustedes vosotros".split())
NEAR = 3  # words between an insult and the person addressed
STEM_LENGTHS = (4, 5, 6)
FOLDS = 4
WHOLE = "."  # ends the entries of the lexicon that are whole words
FEATURES = ("insults", "insult_rate", "insult_weight", "addressed_rate", "capitals", "punctuation",
            "exclamations", "obfuscation", "log_words")


def plain_words(text: str) -> list[str]:
    """Lower-case words with look-alike characters inside words read as letters."""
    found = WORD.findall(text.lower())
    return [w if w.isalpha() else w.strip("@$*!_").translate(LOOKALIKES) if not w.isdigit() else w for w in found]


def text_features(text: str, lexicon: dict[str, float], heads: frozenset[str]) -> list[float]:
    """The dense features of a whole text, in the order of ``FEATURES``.

    Densities are per word, or per character for capitals and punctuation.
    ``heads`` holds the first letters of each entry of the lexicon.
    """
    words = plain_words(text)
    n, chars = max(1, len(words)), max(1, len(text))
    hits, weight, addressed = 0, 0.0, 0
    for at, word in enumerate(words):
        if word[: STEM_LENGTHS[0]] in heads:
            found = max(lexicon.get(word + WHOLE, 0.0), *(lexicon.get(word[:k], 0.0) for k in STEM_LENGTHS))
            if found:
                hits += 1
                weight += found
                addressed += not SECOND_PERSON.isdisjoint(words[max(0, at - NEAR): at + NEAR + 1])
    mixed = len(OBFUSCATED.findall(text))
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    exclaimed = text.count("!")
    marks = exclaimed + sum(map(text.count, "?.,;:*"))
    return [float(hits), hits / n, weight / n, addressed / n, capitals / chars, marks / chars,
            exclaimed / chars, mixed / n, log(n)]


@dataclass
class ToxicityModel:
    """Scores texts.  Without labels of both kinds, ``constant`` is every text's score."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) to documents with a ``text``; null texts count as empty, an old score is replaced."""
        documents = documents.drop("score")
        if self.trees is None:
            return documents.withColumn("score", F.lit(self.constant))
        raw = _raw_scores(self.trees, with_features(documents, self.lexicon))
        calibrated = self.calibration.setPredictionCol("score").transform(raw)
        return calibrated.select(*documents.columns, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def _raw_scores(trees: GBTClassificationModel, featured: DataFrame) -> DataFrame:
    scored = trees.transform(featured.withColumn("_features", array_to_vector("_dense")))
    return scored.withColumn("_raw", vector_to_array("_probability")[1]).drop(
        "_features", "_dense", "_probability", "_margin", "_class")


def with_features(documents: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Add the array ``_dense`` of ``FEATURES`` to documents."""
    names = documents.columns
    heads = frozenset(entry.removesuffix(WHOLE)[: STEM_LENGTHS[0]] for entry in lexicon)
    schema = StructType([*documents.schema, StructField("_dense", ArrayType(DoubleType()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dense = [text_features(text.as_py() or "", lexicon, heads) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(dense, pa.list_(pa.float64()))],
                                             names=[*names, "_dense"])

    return documents.mapInArrow(measure, schema)


def entry_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word and word stem stands, by ``fold``.

    ``labelled`` has ``text``, ``toxic`` and ``fold``.  Stems find other forms
    of an insult, whole words those that begin like harmless ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {(fold, kind): Counter() for fold in range(FOLDS) for kind in (0, 1)}
        for batch in batches:
            for text, toxic, fold in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "fold")), strict=True):
                words = set(plain_words(text or ""))
                stems = {w[:k] for w in words for k in STEM_LENGTHS if len(w) >= k}
                seen[fold, toxic].update(stems | {w + WHOLE for w in words})
        for (fold, toxic), own in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.keys(), pa.string()), pa.array([fold] * len(own), pa.int32()), pa.array([toxic] * len(own), pa.int32()),
                 pa.array(own.values(), pa.int64())], names=["entry", "fold", "toxic", "texts"])

    texts = labelled.select("text", F.col("toxic").cast("int").alias("toxic"), F.col("fold").cast("int").alias("fold"))
    return texts.mapInArrow(count, "entry string, fold int, toxic int, texts long").groupBy("entry", "fold", "toxic").agg(
        F.sum("texts").alias("texts"))


def learned_lexicon(counts: DataFrame, sizes: dict[tuple[int, int], int], without: int | None = None,
                    size: int = 2000, least: float = 2.5) -> dict[str, float]:
    """Words and stems that mark toxic texts, with their log-odds, from all folds but one.

    An entry needs four toxic texts and log-odds of ``least`` against the
    others.  ``sizes`` has the number of texts by fold and label.
    """
    toxic, clean = (sum(n for (fold, own), n in sizes.items() if own == kind and fold != without) for kind in (1, 0))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    of = {kind: F.sum(F.when(F.col("toxic") == kind, F.col("texts")).otherwise(0)) for kind in (0, 1)}
    top = (counts.where(F.lit(True) if without is None else F.col("fold") != without)
           .groupBy("entry").agg(of[1].alias("toxic"), of[0].alias("clean"))
           .where("toxic >= 4").withColumn("odds", odds).where(F.col("odds") >= least)
           .orderBy(F.desc("odds"), "entry").limit(size))
    return {r["entry"]: r["odds"] for r in top.collect()}


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 16_000) -> ToxicityModel:
    """Learn from labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1; null labels are ignored, the higher of two counts).
    About ``sample`` labelled documents are used at most, chosen by a hash of
    their id: the fit then takes the same time at every size of the corpus.
    Toxic ones may fill half of the sample, so rare ones are all used.

    The sample has four folds.  The features of each come from a lexicon of the
    other three, because a text's own words would look more telling than they
    are.  Three folds train the trees, and one calibrates the scores, weighted
    by how common each label is.  Labels too few for that serve both ends.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    places = {1: min(sizes.get(1, 0), sample // 2)}
    places[0] = sample - places[1]
    share = {kind: min(1.0, places[kind] / max(1, sizes.get(kind, 0))) for kind in (0, 1)}
    is_toxic = F.col("toxic") == 1
    chosen = (known.where((is_toxic & hash_share("doc_id", share[1])) | (~is_toxic & hash_share("doc_id", share[0])))
              .withColumn("_weight", F.when(is_toxic, 1 / (share[1] or 1)).otherwise(1 / (share[0] or 1)))
              .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(FOLDS)).cast("int")))
    # The sample is bounded, so its ids are broadcast and no text is shuffled.
    labelled = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    sizes = {(r["fold"], r["toxic"]): r["count"] for r in labelled.groupBy("fold", "toxic").count().collect()}
    if len({kind for _, kind in sizes}) < 2:
        return ToxicityModel({}, constant=float(any(kind for _, kind in sizes)))
    counts = stored(entry_counts(labelled), "lexicon-counts")
    dense = stored(reduce(DataFrame.unionByName, [
        with_features(labelled.where(F.col("fold") == fold), learned_lexicon(counts, sizes, without=fold)).drop("text")
        for fold in range(FOLDS)]), "labelled-features")
    calibrates = F.col("fold") == 0
    fits = ~calibrates
    if len({(fold == 0, kind) for fold, kind in sizes}) < 4:
        fits = calibrates = F.lit(True)
    boosted = GBTClassifier(
        featuresCol="_features", labelCol="toxic", predictionCol="_class", maxIter=15, maxDepth=4, stepSize=0.2, seed=7
    ).setProbabilityCol("_probability").setRawPredictionCol("_margin")
    vectors = dense.withColumn("_features", array_to_vector("_dense"))
    trees = boosted.fit(vectors.where(fits).coalesce(4))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", weightCol="_weight").fit(
        _raw_scores(trees, dense.where(calibrates)).select("_raw", F.col("toxic").cast("double"), "_weight"))
    return ToxicityModel(learned_lexicon(counts, sizes), trees, calibration)
