"""Ranked lexical search: items pass from term owner to term owner and gather scores of documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

ITEMS = 256  # items of a bundle, at most about
DOCUMENTS = 8192  # documents of a slice, at most about
OWNED = (1 / 64, 1 / 8)  # shares of documents up to which the first owners' terms occur; the last owns the rest
FLUSH = 1 << 20  # terms in one batch of output
# Bytes of a text: A-Z become lower case, ASCII characters that no term holds become spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
BUNDLE = ("bundle int, slice int, item_id long, terms array<struct<owner:int,term:long,times:long,most:long>>, "
          "rows array<long>, docs array<long>, scores array<long>")
TERM_ROWS = pa.list_(pa.struct([("owner", pa.int32()), ("term", pa.int64()), ("times", pa.int64()), ("most", pa.int64())]))


def term_counts(texts: DataFrame) -> DataFrame:
    """Count the terms of each text: adds ``n`` (all terms) and ``counts`` to (id, text) rows.

    ``counts`` is an array of (term, times).  Terms are maximal runs of ASCII
    letters, digits and all characters beyond ASCII.  Null texts have none.
    """
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.string())), ("times", pa.list_(pa.int64()))])

    def batch_of(ids: list, sizes: list[int], ends: list[int], terms: list[bytes], times: list[int]) -> pa.RecordBatch:
        at = pa.array(ends, pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
            pa.ListArray.from_arrays(at, pa.array(terms, pa.binary()).cast(pa.string())),
            pa.ListArray.from_arrays(at, pa.array(times, pa.int64()))], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, ends, terms, times = [], [], [0], [], []
            for key, text in zip(batch.column(0), batch.column(1)):
                found = (text.as_py() or "").encode().translate(TERM_BYTES).split()
                own = Counter(found)
                ids.append(key.as_py())
                sizes.append(len(found))
                terms.extend(own)
                times.extend(own.values())
                ends.append(len(terms))
                if len(terms) >= FLUSH:
                    yield batch_of(ids, sizes, ends, terms, times)
                    ids, sizes, ends, terms, times = [], [], [0], [], []
            yield batch_of(ids, sizes, ends, terms, times)

    counted = texts.mapInArrow(count, "id long, n long, terms array<string>, times array<long>")
    return counted.select("id", "n", F.arrays_zip("terms", "times").alias("counts"))


def item_terms(items: DataFrame) -> DataFrame:
    """The terms of each item and how often it holds them (``item_id``, ``term``, ``times``)."""
    return (term_counts(items.select("item_id", "text").distinct())
            .select(F.col("id").alias("item_id"), F.inline("counts"))
            .groupBy("item_id", F.col("terms").alias("term")).agg(F.sum("times").alias("times")))


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Offsets and flat values of a list column."""
    column = column.combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64), column.flatten()


def _integers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy() if isinstance(column, pa.ChunkedArray) else column.to_numpy(zero_copy_only=False)


def owner_stage(owner: int, last: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The work of one term owner on the items of a bundle and the documents of a slice.

    It adds what its terms contribute to the documents' scores.  A document
    stays with an item if its score, with the most that later owners can add,
    reaches the k-th best so far.  One that left and is met again later has a
    part of its score only, which is below that k-th best too.  The last owner
    keeps the ``k`` best.
    """
    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        """Every slice has each item of the bundle; postings may be missing."""
        term, row, gain = (_integers(postings[c]) for c in ("term", "row", "gain"))
        order = np.argsort(term, kind="stable")
        term, row, gain = term[order], row[order], gain[order]
        ends, carried = _lists(bundle["rows"])
        carried = _integers(carried)
        carried_docs, carried_scores = (_integers(_lists(bundle[c])[1]) for c in ("docs", "scores"))
        rows, first, place = np.unique(np.concatenate([row, carried]), return_index=True, return_inverse=True)
        docs = np.concatenate([_integers(postings["doc_id"])[order], carried_docs])[first]
        place, carried_place = place[:len(row)], place[len(row):]
        term_ends, terms = _lists(bundle["terms"])
        owners, term_ids, times, most = (_integers(terms.field(i)) for i in range(4))
        left, right = np.searchsorted(term, term_ids, "left"), np.searchsorted(term, term_ids, "right")
        kept, scores = [], []
        for i in range(bundle.num_rows):
            score = np.zeros(len(rows), np.int64)
            own = slice(ends[i], ends[i + 1])
            score[carried_place[own]] = carried_scores[own]
            held = slice(term_ends[i], term_ends[i + 1])
            for j in np.flatnonzero(owners[held] == owner) + held.start:
                score[place[left[j]: right[j]]] += times[j] * gain[left[j]: right[j]]
            found = np.flatnonzero(score)
            if len(found) > k:
                later = 0 if last else most[held][owners[held] > owner].sum()
                reached = score[found]
                found = found[reached + later >= np.partition(reached, len(found) - k)[len(found) - k]]
            if last:
                found = found[np.lexsort((docs[found], -score[found]))][:k]
            kept.append(found)
            scores.append(score[found])
        at = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in kept])]), pa.int32())
        kept = np.concatenate(kept)
        own = bundle.select(["bundle", "slice", "item_id"]).append_column("terms", bundle["terms"].cast(TERM_ROWS))
        for name, values in (("rows", rows[kept]), ("docs", docs[kept]), ("scores", np.concatenate(scores))):
            own = own.append_column(name, pa.ListArray.from_arrays(at, pa.array(values, pa.int64())))
        return own

    return add


def best_documents(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents that score highest for the terms of each item.

    ``documents`` has a long ``doc_id`` and ``text``, ``items`` a long
    ``item_id`` and ``text``.  Returns ``item_id``, ``rank`` (from 1),
    ``doc_id`` and ``score`` (integers throughout, so reruns agree), best
    first, ties to the smaller ``doc_id``.  Documents without any of the terms
    are no results.

    A term weighs more the fewer documents hold it; further occurrences in one
    document add less and less, the sooner the shorter the document.  Null and
    empty texts have no terms and count for nothing.  A document without an id
    counts in the statistics but is no result.  Rows with one ``doc_id`` are
    documents of their own.  Rows with one ``item_id`` are parts of one item;
    equal ones count once.  Other columns are ignored.

    Each term has one owner, by its share of documents: rare terms first.
    Items travel in bundles of bounded size from owner to owner, once for each
    slice of the documents, and carry scores of those that may still be among
    the best.  So a frequent term's documents are spread over all slices.
    """
    wanted = stored(item_terms(items), "item-terms")
    terms = stored(wanted.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()), "search-terms")
    # A row without a term holds the length of each document; one pass then serves the statistics too.
    lengths = documents.sparkSession.range(1).select(F.lit("").alias("term"), F.lit(-1).cast("long").alias("term_id"))
    known = terms.unionByName(lengths)
    length = F.array(F.struct(F.lit("").alias("terms"), F.col("n").alias("times")))
    counted = (term_counts(documents.select(F.col("doc_id").cast("long"), "text")).where("n > 0")
               .withColumn("row", F.monotonically_increasing_id()))
    found = stored(counted.select("row", F.col("id").alias("doc_id"), "n", F.inline(F.concat(length, "counts")))
                   .join(known, F.col("terms") == F.col("term"))
                   .select("row", "doc_id", "n", "term_id", F.col("times").alias("tf")), "search-postings")
    n_documents, n_terms = found.where("term_id = -1").agg(F.count(F.lit(1)), F.sum("tf")).first()

    # With no documents there are no rows, and any average length will do.
    saturation = F.expr(f"(1000000000 * tf) div (1000 * tf + 8 * (25 + (75 * n * {n_documents}L) div {n_terms or 1}L))")
    postings = found.where("term_id >= 0").withColumn("part", saturation)
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_documents + 2) / (F.col("df") * 2 + 1))).cast("long")
    owner = sum((F.col("df") > share * n_documents).cast("int") for share in OWNED)
    weights = stored(postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("df"), F.max("part").alias("peak"))
                     .select("term_id", weight.alias("weight"), (weight * F.col("peak")).alias("most"), owner.alias("owner")),
                     "term-weights")

    slices = n_documents // DOCUMENTS + 1
    bundle_of = F.pmod(F.xxhash64("item_id"), F.lit(items.count() // ITEMS + 1)).cast("int")
    described = stored(wanted.join(terms, "term").join(weights, "term_id")
                       .select("item_id", bundle_of.alias("bundle"), "term_id", "times", "most", "owner"), "items")
    none = F.array().cast("array<long>")
    bundles = (described.groupBy("bundle", "item_id")
               .agg(F.collect_list(F.struct("owner", F.col("term_id").alias("term"), "times",
                                            (F.col("times") * F.col("most")).alias("most"))).alias("terms"))
               .select("bundle", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "item_id", "terms",
                       none.alias("rows"), none.alias("docs"), none.alias("scores")))
    users = described.select(F.col("bundle").alias("of_bundle"), F.col("term_id").alias("term")).distinct()
    gains = (postings.where("doc_id IS NOT NULL").join(weights, "term_id")
             .select(F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int").alias("slice"), "row", "doc_id",
                     F.col("term_id").alias("term"), (F.col("weight") * F.col("part")).alias("gain"), "owner")
             .join(users, "term"))
    for stage in range(len(OWNED) + 1):
        own = gains.where(F.col("owner") == stage).drop("owner")
        bundles = (bundles.groupBy("bundle", "slice").cogroup(own.groupBy("of_bundle", "slice"))
                   .applyInArrow(owner_stage(stage, stage == len(OWNED), k), BUNDLE))
    best = bundles.select("item_id", F.inline(F.arrays_zip("docs", "scores"))).select(
        "item_id", F.col("docs").alias("doc_id"), F.col("scores").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
