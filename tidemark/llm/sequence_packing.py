"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import tokenizers
from tidemark.llm.common import stored, with_rank

PIECE_SCHEMA = "doc_id {id_type}, piece int, start long, length long, ids_crc32 long"


def tokenised_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut those above ``capacity``.

    A cut document gives full pieces after a first one that takes what is left
    over.  Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit
    numbers.  A null text is empty: its one piece holds ``end_id`` alone.
    """
    schema = PIECE_SCHEMA.format(id_type=documents.schema["doc_id"].dataType.simpleString())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizers.encoder(tokenizer_file)
        for batch in batches:
            rows, pieces = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "")
                ids.append(end_id)
                data = np.array(ids, dtype="<u4").tobytes()
                first = (len(ids) - 1) % capacity + 1
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    pieces.append((piece, start, end - start, zlib.crc32(data[4 * start: 4 * end])))
            piece, start, length, crc = zip(*pieces, strict=True) if pieces else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(encode_batches, schema)


def rounded_lengths(counts: np.ndarray, smallest: int, groups: int) -> np.ndarray:
    """The length that stands for each length: large ones stand for their group.

    Linear grouping: the pieces from ``smallest`` on, in order of length, form
    ``groups`` groups of nearly equal cardinality (equal lengths stay
    together), and each length is rounded up to the largest of its group.
    """
    rounded = np.arange(len(counts))
    lengths = np.flatnonzero(counts[smallest:]) + smallest
    if len(lengths):
        before = np.cumsum(counts[lengths]) - counts[lengths]
        group = before * groups // counts[lengths].sum()
        for g in np.unique(group):
            members = lengths[group == g]
            rounded[members[0]: members[-1] + 1] = members[-1]
    return rounded


def fullest(sizes: dict[int, int], room: int) -> list[int]:
    """Sizes whose sum comes nearest to ``room`` without exceeding it, large sizes preferred.

    ``sizes`` gives how often each size is there, in descending order.
    """
    last = np.zeros(room + 1, dtype=np.int64)  # the size that completed each sum
    reached = np.zeros(room + 1, dtype=bool)
    reached[0] = True
    for size, count in sizes.items():
        front = reached.copy()
        for _ in range(min(count, room // size)):
            front[size:] = front[: room + 1 - size].copy()
            front[:size] = False
            front &= ~reached
            if not front.any():
                break
            last[front] = size
            reached |= front
        if reached[room]:
            break
    total, chosen = int(np.flatnonzero(reached)[-1]), []
    while total:
        chosen.append(int(last[total]))
        total -= chosen[-1]
    return chosen


def configurations(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Cover a demand of sizes by configurations: (count of each size in a sequence, sequences).

    The largest size left is completed as fully as the sizes left allow, and
    that configuration is used for as long as they last.
    """
    left, out = dict(sorted(demand.items(), reverse=True)), []
    while left:
        largest = next(iter(left))
        others = {size: n - (size == largest) for size, n in left.items() if size <= capacity - largest}
        sizes = [largest, *fullest(others, capacity - largest)]
        needed = {size: sizes.count(size) for size in sizes}
        times = min(left[size] // n for size, n in needed.items())
        out.append((needed, times))
        for size, n in needed.items():
            left[size] -= n * times
            if not left[size]:
                del left[size]
    return out


def best_fit(slack: dict[int, int], demand: dict[int, int]) -> tuple[list[tuple[int, int, int, int, int]], dict[int, int]]:
    """Put small pieces, largest first, where they leave the least room.

    ``slack`` counts sequences by free room, ``demand`` pieces by length.
    Sequences of one room are handled as ranges of their ranks.  Returns rows
    (length, first piece rank, pieces, room, first sequence rank) and what
    fits nowhere, by length.
    """
    ranges: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # free room: (first room, from, to)
    for room, n in slack.items():
        ranges[room].append((room, 0, n))
    placed, unplaced = [], {}
    for length, count in sorted(demand.items(), reverse=True):
        done = 0
        while done < count:
            room = min((r for r, held in ranges.items() if r >= length and held), default=None)
            if room is None:
                unplaced[length] = count - done
                break
            origin, start, end = ranges[room].pop()
            n = min(count - done, end - start)
            placed.append((length, done, n, origin, start))
            if n < end - start:
                ranges[room].append((origin, start + n, end))
            ranges[room - length].append((origin, start, start + n))
            done += n
    return placed, unplaced


# Pieces of one size, by rank, get places in sequences: the piece of rank r goes to
# sequence target + (r - low) / each.  With a room, the target is a rank among the
# sequences that have that much room left, otherwise a sequence's number.
SEAT_SCHEMA = "_size long, low long, high long, target long, each long, room long"


def _seats(plan: list[tuple[dict[int, int], int]], first_sequence: int, first_ranks: dict[int, int]) -> list[tuple]:
    """Rows of ``SEAT_SCHEMA`` that carry out configurations."""
    rows, next_rank = [], defaultdict(int, first_ranks)
    for needed, times in plan:
        for size, n in needed.items():
            rows.append((size, next_rank[size], next_rank[size] + n * times, first_sequence, n, None))
            next_rank[size] += n * times
        first_sequence += times
    return rows


def _seated(ranked: DataFrame, rows: list[tuple]) -> DataFrame:
    """Add ``room`` and ``target`` to pieces with ``_size`` and ``_rank``.

    The number of rows is bounded by the number of lengths, whatever the
    number of documents, so they are broadcast.
    """
    seats = (ranked.sparkSession.createDataFrame(rows, SEAT_SCHEMA).groupBy("_size")
             .agg(F.collect_list(F.struct("low", "high", "target", "each", "room")).alias("_seats")))
    held = F.filter("_seats", lambda s: (s["low"] <= F.col("_rank")) & (F.col("_rank") < s["high"]))
    seat = F.col("_seat")
    return (ranked.join(F.broadcast(seats), "_size").withColumn("_seat", F.get(held, F.lit(0)))
            .withColumn("target", seat["target"] + F.floor((F.col("_rank") - seat["low"]) / seat["each"]))
            .withColumn("room", seat["room"]).drop("_seat", "_seats", "_size", "_rank"))


def pack_pieces(pieces: DataFrame, capacity: int, smallest: int | None = None, groups: int = 512) -> DataFrame:
    """Pack pieces of at most ``capacity`` tokens into few sequences.

    Adds ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and
    ``length``.  Pieces from ``smallest`` on (a sixteenth of the capacity by
    default) are grouped and rounded up, and the few rounded sizes are packed
    by repeated configurations.  Actual pieces then take the places of their
    group, and the small ones go where they fit best.

    The plan is made from the number of pieces per length, so its size depends
    on the capacity alone; documents never leave the executors.  Repeated rows
    are packed one by one; no rows give no sequences.
    """
    spark = pieces.sparkSession
    smallest = smallest or max(1, capacity // 16)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    rounded = rounded_lengths(counts, smallest, groups)
    sizes = spark.createDataFrame([(n, int(size)) for n, size in enumerate(rounded)], "length long, _size long")
    ranked = stored(with_rank(pieces.join(F.broadcast(sizes), "length"), ["_size"], ["doc_id", "piece"], "_rank"),
                    "ranked-pieces")

    demand: dict[int, int] = defaultdict(int)
    for length in np.flatnonzero(counts[smallest:]) + smallest:
        demand[int(rounded[length])] += int(counts[length])
    plan = configurations(demand, capacity)
    large = (_seated(ranked.where(F.col("length") >= smallest), _seats(plan, 0, {}))
             .withColumnRenamed("target", "sequence_id").drop("room"))

    # Sequences by the room that their actual pieces leave.
    rooms = large.groupBy("sequence_id").agg((capacity - F.sum("length")).alias("room"))
    rooms = stored(with_rank(rooms, ["room"], ["sequence_id"], "_rank"), "sequence-rooms")
    slack = {int(room): int(n) for room, n in rooms.groupBy("room").count().collect()}
    small = {int(length): int(counts[length]) for length in np.flatnonzero(counts[:smallest])}
    placed, unplaced = best_fit(slack, small)
    taken = {length: small[length] - n for length, n in unplaced.items()}
    rows = [(length, start, start + n, rank, 1, room) for length, start, n, room, rank in placed]
    rows += _seats(configurations(unplaced, capacity), sum(times for _, times in plan), taken)
    little = _seated(ranked.where(F.col("length") < smallest), rows)
    free = rooms.select(F.col("room").alias("_room"), F.col("_rank").alias("_at"), "sequence_id")
    little = (little.join(free, (F.col("room") == F.col("_room")) & (F.col("target") == F.col("_at")), "left")
              .withColumn("sequence_id", F.coalesce("sequence_id", "target"))
              .drop("room", "target", "_room", "_at"))

    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece")
    before = F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return large.unionByName(little).withColumn("offset", F.coalesce(before, F.lit(0)).cast("long"))


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Encode documents (``doc_id``, ``text``) and pack them into sequences.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Other columns are ignored.
    """
    pieces = stored(tokenised_pieces(documents, tokenizer_file, capacity), "pieces")
    return pack_pieces(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
