"""The stages of the corpus pipeline on small made-up documents with odd rows."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, kept int, size string"


def documents(spark, texts):
    """Rows of (id, text), with columns named like some that the operators add."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "own", 7, None) for i, t, s in texts], COLUMNS)


def prose(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def ids(df):
    return sorted((r["doc_id"] is not None, r["doc_id"] or 0) for r in df.collect())


def known(*own):
    return sorted((i is not None, i or 0) for i in own)


def test_one_document_of_each_group_of_copies_stays(spark):
    rng = random.Random(8)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(1, a, "x"), (2, a, "y"), (3, a + " more", "x"), (4, b, "x"), (4, b, "x"), (5, c, "x"), (5, a, "x"),
            (None, d, None), (None, None, "x"), (None, None, "x"), (7, "", "x"), (8, " ", "x")]
    left = corpus_pipeline.drop_near_copies(spark, documents(spark, rows), "")
    assert ids(left) == known(1, 4, 5, None, None, None, 7, 8)
    assert left.where("doc_id = 5").first()["text"] == c


def test_repeated_passages_go_and_other_columns_stay(spark):
    rng = random.Random(9)
    passage, own = prose(rng, 50), prose(rng, 40)
    rows = [(1, f"{own} {passage}", "x"), (2, f"{passage}  end", "x"), (3, "two  spaces", None), (None, None, "x")]
    docs = documents(spark, rows)
    left = corpus_pipeline.drop_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    got = {r["doc_id"]: (r["text"], r["n_chars"], r["score"], r["kept"]) for r in left.collect()}
    assert got == {1: (own, len(own), "own", 7), 2: ("end", 3, "own", 7), 3: ("two  spaces", 11, "own", 7),
                   None: (None, 0, "own", 7)}


def test_the_mix_repeats_rows_with_and_without_ids(spark):
    rng = random.Random(10)
    rows = [(i if i % 3 else None, prose(rng, 20), "a" if i < 90 else "b") for i in range(100)]
    docs = documents(spark, rows)
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    # Source b weighs 2 of 3 parts, and may give three times its size.
    assert mixed.where("source = 'b'").count() == 30
    assert abs(mixed.where("source = 'a'").count() - 70) <= 1
    assert not mixed.where("doc_id is null").isEmpty()


def test_toxic_documents_go(spark, tmp_path):
    rng = random.Random(11)  # made-up insults in made-up prose
    rows = [(i, prose(rng, 40) + (" you blorgface you snarfling you blorgface" if i % 4 == 0 else ""), "x") for i in range(800)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert ids(clean) == known(*(i for i in range(800) if i % 4))
    assert clean.where("score != 'own'").isEmpty()
