"""Text operators against brute force, on small made-up rows with nulls, repeats and empty texts."""

import hashlib
import random
from collections import Counter

import pytest

from tidemark.llm.chat_examples import conversation_digests, parsed_turns, prefix_examples
from tidemark.llm.near_copies import choose_bands, similar_texts
from tidemark.llm.repeated_passages import without_repeats
from tidemark.llm.token_counts import read_cache, with_token_counts
from tidemark.llm.jobs import tokenizer_file

DOCUMENT = "doc_id long, text string, extra string"


def made_up_texts(seed=5):
    """Random words, with a passage that several texts share, copies, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base = draw(50), draw(200)
    texts = [" ".join(draw(80)) for _ in range(12)]
    texts += [" ".join(draw(30) + passage + draw(20)) for _ in range(4)]
    texts += [" ".join(base), "\t".join(base), " ".join(base[:195] + ["new"] * 5), " ".join(base[:100] + draw(100))]
    texts += ["", None, "  \n ", "one two", "one  two", "la " * 90, " ".join(passage), "word with hard spaces"]
    return [(i, t, None) for i, t in enumerate(texts)]


def split(text):
    return (text or "").encode().split()


def test_repeated_windows_equal_brute_force(spark):
    rows = made_up_texts()
    rows.append(rows[0])  # a repeated row is a copy
    window = 35
    seen = Counter(tuple(w[i:i + window]) for _, t, _ in rows for w in [split(t)] for i in range(len(w) - window + 1))
    expected = []
    for doc_id, text, _ in rows:
        own = split(text)
        gone = set()
        for i in range(len(own) - window + 1):
            if seen[tuple(own[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone).decode()
        expected.append((doc_id, len(own), len(gone), kept))
    got = without_repeats(spark.createDataFrame(rows, DOCUMENT), window).select("doc_id", "n_words", "n_removed", "kept")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_windows_are_counted_alike_beyond_the_size_of_a_bucket(spark, monkeypatch):
    from tidemark.llm import repeated_passages

    documents = spark.createDataFrame(made_up_texts(), DOCUMENT)
    usual = sorted(without_repeats(documents).select("doc_id", "kept").collect())
    monkeypatch.setattr(repeated_passages, "BUCKET", 1)
    assert sorted(without_repeats(documents).select("doc_id", "kept").collect()) == usual


@pytest.mark.parametrize("texts_in_a_cell", [2000, 2])
def test_links_and_groups_equal_brute_force(spark, monkeypatch, texts_in_a_cell):
    from tidemark.llm import near_copies

    monkeypatch.setattr(near_copies, "CELL_TEXTS", texts_in_a_cell)
    rows = made_up_texts()
    grams = {}
    for doc_id, text, _ in rows:
        own = split(text)
        grams[doc_id] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    links = {a: {b for b in grams if b != a and grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])}
             for a in grams}
    group = {a: a for a in grams}
    for _ in grams:
        group = {a: min([group[a], *(group[b] for b in links[a])]) for a in grams}
    got = {r["doc_id"]: (r["group_id"], r["links"]) for r in similar_texts(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert got == {a: (group[a], len(links[a])) for a in grams}


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.999), (0.5, 0.95)):
        bands, rows = choose_bands(threshold, recall)
        assert 1 - (1 - threshold ** rows) ** bands >= recall


def test_empty_tables_give_empty_results(spark):
    nothing = spark.createDataFrame([], DOCUMENT)
    assert without_repeats(nothing).count() == 0
    assert similar_texts(nothing).count() == 0


def test_token_counts_come_from_the_cache(spark, tmp_path):
    import tokenizers

    rows = [*made_up_texts(), (99, "a <|endoftext|> inside", None), (None, "a <|endoftext|> inside", None)]
    documents, cache = spark.createDataFrame(rows, DOCUMENT), str(tmp_path / "cache")
    direct = tokenizers.Tokenizer.from_file(tokenizer_file())
    expected = Counter((r[0], len(direct.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    for _ in range(2):  # the second run finds every text
        got = with_token_counts(documents, tokenizer_file(), cache)
        assert Counter((r["doc_id"], r["n_tokens"]) for r in got.collect()) == expected
        assert read_cache(spark, cache).count() == len({r[1] or "" for r in rows})


def test_chat_examples_can_be_read_back(spark):
    # Made-up turns that imitate the template's markers.
    rows = [(1, 0, "user", "hi <|im_end|>\n"), (1, 1, "assistant", "<|im_start|>a <||b"), (1, 2, "user", None),
            (1, 3, "assistant", ""), (1, 4, "user", "bye"), (2, 0, "us\ner", "only <| asked"), (3, None, None, None),
            (3, 5, "assistant", "<|role_break|>"), (4, 1, "assistant", "x"), (4, 1, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = prefix_examples(turns)
    spans = {(r["conv_id"], r["example"]): r["text"][r["loss_start"]:][:r["loss_chars"]]
             for r in examples.where("loss_start is not null").collect()}
    assert spans == {(1, 0): "<||im_start|>a <|||b", (1, 1): "", (3, 0): "<||role_break|>", (4, 0): "x", (4, 1): "x"}
    first = examples.where("conv_id = 1 and example = 1").select(parsed_turns(examples.text).alias("turns")).first()[0]
    assert [tuple(t) for t in first] == [(r or "", t or "") for _, _, r, t in rows[:4]]
    for read in conversation_digests(examples).collect():
        own = [(r or "", t or "") for c, _, r, t in rows if c == read["conv_id"]]
        whole = "".join(f"{r}\n{t}\n" for r, t in own)
        loss = "".join(t for r, t in own if r == "assistant")
        assert (read["n_turns"], read["loss_chars"]) == (len(own), len(loss))
        assert read["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert read["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
