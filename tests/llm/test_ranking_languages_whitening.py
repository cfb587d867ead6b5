"""Ranked search, language identification and whitening on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import ranked_terms
from tidemark.llm.language_codes import codewords, learn_languages
from tidemark.llm.ranked_terms import best_documents
from tidemark.llm.whitening import directions, squared_singular_values, upper_bidiagonal, whiten


def terms_of(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def best_by_brute_force(documents, items, k):
    held = [(i, Counter(terms_of(text))) for i, text in documents]
    held = [(i, own) for i, own in held if own]
    n_documents, n_terms = len(held), sum(sum(own.values()) for _, own in held)
    df = Counter(t for _, own in held for t in own)
    want = set()
    for item, text in items:
        scores = []
        for i, own in held:
            m = 25 + (75 * sum(own.values()) * n_documents) // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[t] + 1)))
                        * ((10 ** 9 * own[t]) // (1000 * own[t] + 8 * m)) for t, times in Counter(terms_of(text)).items())
            if score > 0 and i is not None:
                scores.append((-score, i))
        want |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return want


def test_best_documents_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_terms, "DOCUMENTS", 40)  # several slices and bundles
    monkeypatch.setattr(ranked_terms, "ITEMS", 5)
    rng = random.Random(5)

    def words(count):
        return " ".join(f"w{int(rng.expovariate(0.05))}" for _ in range(count))

    documents = [(i, words(rng.randint(1, 60))) for i in range(300)]
    documents += [(i, "the same Ünï-code, w3 w3") for i in range(300, 360)]  # ties
    documents += [(400, None), (401, ""), (402, " -- !"), (403, "w1 w2 " * 50000), (None, "w5 w5 w500")]
    items = [(i, words(12)) for i in range(20)]
    items += [(50, "THE same same ünï"), (51, None), (52, "nowhere"), (53, "w2." * 3000)]
    given = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit(1)).withColumn("row", F.lit("x"))
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string").withColumn("terms", F.lit(0))
    got = [tuple(r) for r in best_documents(given, asked, 7).collect()]
    assert len(got) == len(set(got))
    assert set(got) == best_by_brute_force(documents, items, 7)


def test_nothing_is_found_in_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert best_documents(none, some, 3).isEmpty()
    assert best_documents(some, none, 3).isEmpty()
    assert best_documents(some, some, 3).count() == 1


# Made-up languages: syllables of their own and some that all share.
SYLLABLES = {"aa": "bra dro kel", "bb": "fil mos tün", "cc": "шар мол где", "dd": "東京 大阪 名古屋"}


def made_up_text(rng, lang, words):
    own = SYLLABLES[lang].split() * 3 + ["ta", "ri"]
    return " ".join("".join(rng.choice(own) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    rows = [(i, lang := rng.choice(list(SYLLABLES)), made_up_text(rng, lang, rng.randint(2, 50))) for i in range(800)]
    rows += [(900, "aa", None), (901, None, "ta ri"), (902, "bb", "12 -- !"), (903, "bb", ""),
             (904, "aa", made_up_text(rng, "aa", 100000)), (905, "cc", made_up_text(rng, "cc", 40).upper())]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("score", F.lit("old"))
    model = learn_languages(table.where("doc_id % 4 != 0 AND doc_id < 904"))
    assert model.languages == sorted(SYLLABLES)
    found = {r["doc_id"]: r for r in model.predict(table).collect()}
    assert len(found) == len(rows)
    right = sum(found[i]["lang_pred"] == lang for i, lang, _ in rows if i % 4 == 0 and i < 800)
    assert right >= 0.98 * 200
    assert {found[i]["lang_pred"] for i in (900, 902, 903)} == {"und"}
    assert found[904]["lang_pred"] == "aa" and found[905]["lang_pred"] == "cc"
    assert all(0 <= r["score"] <= 1 for r in found.values())
    both = " ".join(made_up_text(rng, lang, 40) for lang in ("aa", "bb"))
    mixed = spark.createDataFrame([("ta ri",), (both,)], "text string")
    assert [r["ambiguous"] for r in model.predict(mixed).collect()] == [True, True]
    assert not found[904]["ambiguous"] and not found[905]["ambiguous"]


def test_no_or_one_language(spark):
    texts = spark.createDataFrame([("abc def", None), ("xyz", "zz")], "text string, lang string")
    assert {r["lang_pred"] for r in learn_languages(texts.where("lang IS NULL")).predict(texts).collect()} == {"und"}
    assert {r["lang_pred"] for r in learn_languages(texts).predict(texts).collect()} == {"zz"}
    assert learn_languages(texts).predict(texts.limit(0)).isEmpty()


@pytest.mark.parametrize("languages", [2, 4, 7, 30, 200])
def test_codewords_correct_errors(languages):
    code = codewords(languages)
    apart = [(code[i] != code[j]).sum() for i in range(languages) for j in range(i)]
    assert min(apart) >= max(1, code.shape[1] // 4)
    assert np.abs(code.sum(0)).max() < languages  # every bit parts the languages


def orthogonal(rng, n):
    return np.linalg.qr(rng.normal(size=(n, n)))[0]


def test_singular_values_and_directions():
    rng = np.random.default_rng(2)
    graded = 10.0 ** -np.arange(16)
    for values in (rng.uniform(1, 2, 40), graded, np.repeat([5.0, 3.0, 1.0], 8), 1 + 1e-9 * np.arange(20), [2.0]):
        matrix = np.linalg.qr(np.diag(values) @ orthogonal(rng, len(values)), mode="r")
        diagonal, above, right = upper_bidiagonal(matrix)
        squares = squared_singular_values(diagonal, above)
        want = np.sort(np.square(values))[::-1]
        assert np.abs(squares - want).max() <= 1e-13 * want[0]
        found = right @ directions(diagonal, above, squares, len(values))
        assert np.abs(found.T @ found - np.eye(len(values))).max() < 1e-10
        assert np.abs(matrix.T @ (matrix @ found) - found * squares).max() < 1e-12 * want[0]


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(600, 9)) @ rng.normal(size=(9, 9)) * 50).astype(int) + 1000000
    rows[:, 8] = 7  # without variance
    rows[300:500] = rows[0]  # copies, which the fit counts once
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(1000, None), (0, rows[5].tolist())]
    given = spark.createDataFrame(data, "vec_id long, vector array<long>").withColumn("n", F.lit("x")).repartition(7)
    got = defaultdict(list)
    for r in whiten(given, 16).collect():
        got[r["vec_id"]].append(r)
    distinct = np.unique(rows, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = (n * distinct - sums) / n
    variance, turn = np.linalg.eigh(centred.T @ centred / n)
    variance, turn = variance[::-1][:8], turn[:, ::-1][:, :8]
    assert len(got) == 600 and len(got[0]) == 16  # two rows with id 0
    for i in range(1, 600):
        own = sorted(got[i], key=lambda r: r["component"])
        assert [r["component"] for r in own] == list(range(1, 9))
        want = np.abs((n * rows[i] - sums) / n @ turn / np.sqrt(variance))
        assert np.abs(np.abs([r["whitened"] for r in own]) - want).max() < 1e-8
        assert {r["deviation"] for r in own} == {int(((n * rows[i] - sums) ** 2).sum())} and own[0]["n"] == n
        assert np.allclose([r["explained"] for r in own], variance / variance.sum(), rtol=1e-9)
    assert got[1][0]["identity_error"] < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    for data in ([], [(1, None)], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])], [(1, [])]):
        assert whiten(spark.createDataFrame(data, "vec_id long, vector array<long>"), 4).isEmpty()
    far = spark.createDataFrame([(1, [2 ** 40]), (2, [0])], "vec_id long, vector array<long>")
    assert {r["deviation"] for r in whiten(far, 4).collect()} == {None}
