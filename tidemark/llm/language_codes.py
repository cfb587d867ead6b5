"""Language identification by error-correcting output codes over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import hash_share

ORDERS = (2, 3, 5)  # bytes in an n-gram
BUCKETS = 1 << 15  # hashed n-grams of one order
SAMPLE = 5000  # texts of a language to learn from, at most about
CHECKED = 0.2  # share of them that measures the classifiers instead
CHUNK = 1 << 17  # n-grams looked up at once
EXHAUSTIVE = 7  # languages up to which a codeword has one bit for each way to part them in two
ODDS = 10  # by which the best language must beat the next, or else the text is ambiguous
APART = 0.2  # share of all evidence that must part the two best codewords, or else the text is ambiguous
UNKNOWN = "und"
# Bytes of a lower-case text: ASCII characters other than letters become spaces.
LETTER_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 for each language, far apart from every other row.

    Few languages get every split in two as a bit.  For more, the best of many
    random codes is taken, whose length grows with the logarithm of their number.
    """
    if languages <= EXHAUSTIVE:
        splits = np.arange(1, max(2, 1 << languages >> 1))
        return 1 - 2 * ((splits >> np.arange(languages)[:, None]) & 1)
    rng, best, apart = np.random.default_rng(0), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, int(np.ceil(12 * np.log2(languages)))))
        alike = code @ code.T - 2 * code.shape[1] * np.eye(languages)
        if code.shape[1] - alike.max() > apart and np.abs(code.sum(0)).max() < languages:
            best, apart = code, code.shape[1] - alike.max()
    return best


def ngrams(text: str) -> np.ndarray:
    """Bucket numbers of all n-grams of a text; each order has buckets of its own."""
    letters = b" ".join(text.lower().encode().translate(LETTER_BYTES).split())
    data = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint64)
    found = []
    for i, order in enumerate(ORDERS):
        code = np.zeros(max(0, len(data) - order + 1), np.uint64)
        for j in range(order):
            code = code << np.uint64(8) | data[j: j + len(code)]
        hashed = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKETS.bit_length() + 1)
        found.append(hashed.astype(np.int64) + i * BUCKETS)
    return np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of n-grams for each bit, the languages' codewords and how far each bit is trusted."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def bits(self, text: str) -> np.ndarray:
        """Evidence for each bit: above 0 for 1, below for -1."""
        found, total = ngrams(text), np.zeros(self.code.shape[1])
        for start in range(0, len(found), CHUNK):
            total += self.weights[found[start: start + CHUNK]].sum(0)
        return total / len(ORDERS)

    def decode(self, text: str) -> tuple[str, float, bool]:
        """The language whose codeword has the least logistic loss, its probability, and whether that is unsure.

        Bits count by trust.  The two best codewords may be likely alike, or
        little of the evidence may part them, as in texts of two languages.
        """
        bits = self.bits(text)
        loss = (self.trust * np.logaddexp(0, -self.code * bits)).sum(1)
        order = np.argsort(loss, kind="stable")
        best, gaps = order[0], loss - loss[order[0]]
        unsure = False
        if len(order) > 1:
            parting = np.abs(bits[self.code[best] != self.code[order[1]]]).sum()
            unsure = bool(gaps[order[1]] < np.log(ODDS) or parting < APART * np.abs(bits).sum())
        return self.languages[best], float(1 / np.exp(-np.minimum(700, gaps)).sum()), unsure

    def predict(self, table: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``ambiguous`` to a table with ``text``.

        The language is the one whose codeword has the least loss, ``und``
        where a text is null or has no letter (score 0).  ``score`` is its
        probability among the languages.  ``ambiguous`` marks texts that fit two
        codewords about alike, and those without a language.
        """
        columns = [F.col(c) for c in table.columns if c not in ("lang_pred", "score", "ambiguous")]
        given = table.select(*columns, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
        at, letters = given.columns.index("text"), len(columns)

        def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names, scores, unsure = [], [], []
                for text, known in zip(batch.column(at), batch.column(letters)):
                    if not known.as_py() or not self.languages:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        unsure.append(True)
                        continue
                    name, score, doubt = self.decode(text.as_py())
                    names.append(name)
                    scores.append(score)
                    unsure.append(doubt)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:letters], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(unsure, pa.bool_())],
                    names=[*(f"c{i}" for i in range(letters)), "lang_pred", "score", "ambiguous"])

        fields = [f"c{i} {given.schema[i].dataType.simpleString()}" for i in range(letters)]
        found = given.mapInArrow(decide, ", ".join([*fields, "lang_pred string, score double, ambiguous boolean"]))
        return found.toDF(*given.columns[:-1], "lang_pred", "score", "ambiguous")


def _counts(texts: DataFrame, languages: list[str]) -> np.ndarray:
    """How often the texts of each language hold each n-gram."""
    size = len(ORDERS) * BUCKETS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), size), np.int64)
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                total[languages.index(lang.as_py())] += np.bincount(ngrams(text.as_py()), minlength=size)
        lang, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(total[lang, bucket])],
                                         names=["lang", "bucket", "times"])

    summed = (texts.select("text", "lang").mapInArrow(count, "lang long, bucket long, times long")
              .groupBy("lang", "bucket").agg(F.sum("times").alias("times")).toArrow())
    total = np.zeros((len(languages), size))
    total[summed["lang"].to_numpy(), summed["bucket"].to_numpy()] = summed["times"].to_numpy()
    return total


def learn_languages(texts: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn to tell the languages of a table with ``text`` and ``lang`` apart.

    Rows without a language or a letter are left out.  About ``sample`` texts
    of each language are used, chosen by a hash of the text, so reruns agree;
    most give the n-gram counts, and a fifth measure how well each bit's
    classifier does for each language, which becomes its weight in decoding.
    Without any usable row, every text will be ``und``.
    """
    usable = texts.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    code = codewords(len(languages))
    size = len(ORDERS) * BUCKETS
    if not languages:
        return LanguageModel([], code, np.zeros((size, code.shape[1]), np.float32), np.ones(code.shape))
    chosen = F.lit(False)
    for lang in languages:
        chosen = chosen | ((F.col("lang") == lang) & hash_share("text", sample / sizes[lang]))
    checked = F.pmod(F.xxhash64(F.lit("check"), "text"), F.lit(1000)) < int(1000 * CHECKED)
    counts = _counts(usable.where(chosen & ~checked), languages)

    # Each language counts alike, however many texts it has.
    shares = np.zeros_like(counts)
    for i in range(len(ORDERS)):
        own = slice(i * BUCKETS, (i + 1) * BUCKETS)
        shares[:, own] = (counts[:, own] + 0.5) / (counts[:, own].sum(1, keepdims=True) + 0.5 * BUCKETS)
    weights = np.zeros((size, code.shape[1]), np.float32)
    for bit in range(code.shape[1]):
        ones, others = code[:, bit] == 1, code[:, bit] == -1
        if ones.any() and others.any():
            weights[:, bit] = np.log(shares[ones].mean(0)) - np.log(shares[others].mean(0))
    model = LanguageModel(languages, code, weights, np.ones(code.shape))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array([languages.index(x.as_py()) for x in batch.column(1)], int)
            right = [(model.bits(text.as_py()) * code[i] > 0).astype(int) for text, i in zip(batch.column(0), lang)]
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(right, pa.list_(pa.int64()))], names=["lang", "right"])

    measured = (usable.where(chosen & checked).mapInArrow(measure, "lang long, right array<long>")
                .select("lang", F.posexplode("right").alias("bit", "right"))
                .groupBy("lang", "bit").agg(F.sum("right").alias("right"), F.count(F.lit(1)).alias("texts")).collect())
    trust = np.ones(code.shape)
    for r in measured:
        trust[r["lang"], r["bit"]] = (r["right"] + 1) / (r["texts"] + 2)
    return LanguageModel(languages, code, weights, trust * code.shape[1] / trust.sum(1, keepdims=True))
