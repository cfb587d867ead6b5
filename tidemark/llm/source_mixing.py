"""Mixing sources to target weights by entropy balancing over documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, with_rank

NEWTON_STEPS = 60


def source_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Words that each source should give to the mix.

    Takes one row per source (``source``, ``source_size``).  Sources in code
    point order, null last, weigh ``weights`` in turn and share the sum of all
    sizes.  A target stops at ``cap`` times its source's size, and the excess
    is shared among the others by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("_turn", (F.row_number().over(order) - 1) % len(weights)).withColumn(
        "_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("_turn").cast("int")))
    # Sources fill up in the order of room per weight.  With the first k full,
    # the others get `level` times their weight; a source is full if its room
    # is reached at the level that holds once all before it are full.
    room = F.col("source_size") * F.lit(float(cap))
    filling = Window.orderBy(room / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
             ) / F.sum("_weight").over(after)
    full = room <= F.col("_level") * F.col("_weight")
    open_level = F.max(F.when(~full, F.col("_level"))).over(everything)
    return (weighted.withColumn("_level", level)
            .withColumn("target", F.when(full, room).otherwise(open_level * F.col("_weight")))
            .drop("_turn", "_weight", "_level"))


def _rate(tilt: Column, size: Column, cap: float) -> Column:
    """Copies per document: 1 without tilt, exponential in tilt * size, at most ``cap``."""
    grown = F.exp(F.least(F.greatest(tilt * size, F.lit(-700.0)), F.lit(700.0)))
    return cap * grown / (cap - 1 + grown)


def _solved_tilt(cells: Column, target: Column, cap: float) -> Column:
    """The tilt at which the rated sizes of one source add up to its target.

    This is the root of the dual's gradient.  Each Newton step uses the sums of
    gradient and curvature over the source's sizes; a step that leaves the
    interval known to hold the root is replaced by halving that interval.
    """
    def step(state: Column, _: Column) -> Column:
        def add(sums: Column, cell: Column) -> Column:
            rate = _rate(state["tilt"], cell["scaled"], cap)
            slope = rate * (1 - rate / cap) * cell["scaled"]
            words = cell["size"] * cell["documents"]
            return F.struct((sums["words"] + rate * words).alias("words"), (sums["slope"] + slope * words).alias("slope"))

        sums = F.aggregate(cells, F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope")), add)

        def moved(total: Column) -> Column:
            low = F.when(total["words"] < target, state["tilt"]).otherwise(state["low"])
            high = F.when(total["words"] < target, state["high"]).otherwise(state["tilt"])
            newton = state["tilt"] + F.try_divide(target - total["words"], total["slope"])
            inside = (newton > low) & (newton < high)
            return F.struct(low.alias("low"), high.alias("high"),
                            F.when(inside, newton).otherwise((low + high) / 2).alias("tilt"))

        return F.get(F.transform(F.array(sums), moved), F.lit(0))

    start = F.struct(F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), F.lit(0.0).alias("tilt"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["tilt"]


def mix_sources(documents: DataFrame, size: Column, weights: Sequence[float] = (1.0, 2.0, 3.0),
                cap: int = 3) -> DataFrame:
    """Choose how often each document enters a mix with given source weights.

    ``documents`` has ``doc_id`` and ``source``; ``size`` is a document's
    number of words.  Returns ``doc_id``, ``size``, ``source``,
    ``source_size``, ``target`` (of its source) and ``copies``, from 0 to
    ``cap``.

    Among all rates that give each source its target, entropy balancing takes
    those nearest to one copy per document: exponentials of the size, bounded
    by ``cap``.  Rates depend on source and size alone, so the solver and the
    rounding work on counts per (source, size), whose number is bounded by the
    lengths that texts have, and no source gathers its documents in a task.
    Rounding leaves each source within a few words of its target wherever it
    has short documents to fill the rest.

    Documents without words get one copy.  The choice depends on ids and sizes
    alone, so reruns agree.  Repeated rows count as documents of their own.
    """
    sized = stored(documents.select("doc_id", "source", size.cast("long").alias("size")), "document-sizes")
    cells = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    targets = source_targets(
        cells.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")), weights, cap)
    # Largest sizes first: rounding then errs by less than the largest document, never above the target.
    per_source = (cells.where("size > 0").groupBy("source").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("size", "documents")))).alias("cells"))
        .withColumnRenamed("source", "_source"))
    solved = targets.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    mean = F.col("source_size") / F.aggregate("cells", F.lit(0).cast("long"), lambda n, c: n + c["documents"])
    scaled = F.transform("cells", lambda c: F.struct(
        c["size"].alias("size"), c["documents"].alias("documents"), (c["size"] / mean).alias("scaled")))
    tilted = solved.withColumn("cells", scaled).withColumn("tilt", _solved_tilt(F.col("cells"), F.col("target"), cap))
    full = F.col("target") >= F.col("source_size") * (cap - 1e-9)
    rated = tilted.select("source", "source_size", "target", F.posexplode("cells").alias("place", "cell"), F.when(
        full, F.lit(float(cap))).otherwise(_rate(F.col("tilt"), F.col("cell.scaled"), cap)).alias("rate"))
    return _assign_copies(sized, targets, _rounded(rated, cap))


def _rounded(rated: DataFrame, cap: int) -> DataFrame:
    """Whole copies for each (source, size), near the target of each source."""
    running = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    due = F.floor(F.sum(F.col("rate") * F.col("cell.documents")).over(running) + 1e-6)
    whole = (rated.withColumn("_due", due)
             .withColumn("given", F.col("_due") - F.coalesce(F.lag("_due").over(
                 Window.partitionBy("source").orderBy("place")), F.lit(0)))
             .withColumn("given", F.least("given", F.col("cell.documents") * cap)))
    lists = whole.groupBy("source").agg(
        F.first("target").alias("target"),
        F.array_sort(F.collect_list(F.struct("place", F.col("cell.size").alias("size"),
                                             F.col("cell.documents").alias("documents"), "given"))).alias("cells"))
    taken = F.aggregate("cells", F.lit(0).cast("long"), lambda n, c: n + c["given"] * c["size"])

    # What is missing is filled like change: as many of the largest size as fit, then the next.
    def fill(state: Column, cell: Column) -> Column:
        more = F.least(F.floor(state["missing"] / cell["size"]), cell["documents"] * cap - cell["given"])
        return F.when(more > 0, F.struct(
            (state["missing"] - more * cell["size"]).alias("missing"),
            F.concat(state["extra"], F.array(F.struct(cell["size"].alias("size"), more.alias("more")))).alias("extra")
        )).otherwise(state)

    start = F.struct((F.floor(F.col("target") + 1e-6) - taken).alias("missing"),
                     F.array().cast("array<struct<size:bigint,more:bigint>>").alias("extra"))
    extra = F.map_from_entries(F.aggregate("cells", start, fill)["extra"])
    return lists.withColumn("extra", extra).select("source", "extra", F.explode("cells").alias("cell")).select(
        "source", F.col("cell.size").alias("size"), F.col("cell.documents").alias("documents"),
        (F.col("cell.given") + F.coalesce(F.try_element_at("extra", F.col("cell.size")), F.lit(0))).alias("given"))


def _assign_copies(sized: DataFrame, targets: DataFrame, quotas: DataFrame) -> DataFrame:
    """Share the copies of each (source, size) evenly among its documents."""
    ranked = with_rank(sized, ["source", "size"], ["doc_id"], "_rank")
    quotas = quotas.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "documents", "given")
    targets = targets.withColumnRenamed("source", "_source")
    even = F.floor(F.col("given") / F.col("documents"))
    copies = F.when(F.col("given").isNull(), 1).otherwise(
        even + (F.col("_rank") < F.col("given") - even * F.col("documents")).cast("long"))
    return (ranked.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
            .drop("_source", "_size")
            .join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source", "source_size", "target", copies.cast("long").alias("copies")))
