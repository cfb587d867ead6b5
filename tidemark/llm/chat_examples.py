"""Chat formatting: one training example per assistant turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, ROLE_BREAK = "<|im_start|>", "<|im_end|>", "<|role_break|>"


def escape(text: Column) -> Column:
    """Break control strings inside a text: every ``<|`` run gains one ``|``.

    ``<|`` becomes ``<||``, ``<||`` becomes ``<|||`` and so on, so no control
    string remains and ``unescape`` restores the text.
    """
    return F.regexp_replace(text, r"<(\|+)", r"<$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def _header(role: Column) -> Column:
    """The start of a turn: the first line break ends the role, so one inside it is marked."""
    return F.concat(F.lit(TURN_START), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))


def _rendered(turn: Column) -> Column:
    return F.concat(_header(turn["role"]), escape(turn["text"]), F.lit(TURN_END + "\n"))


def conversations_in_order(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` (role, text) in order.

    Turns are ordered by number, null first; rows with one number by role and
    text.  Repeated rows are turns of their own.  Null roles and texts are
    empty.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Expand every assistant turn into an example with all turns before it.

    Takes rows of (conv_id, turn, role, text); other columns are ignored.
    Returns ``conv_id``, ``example`` (from 0), ``text``, and the span of
    ``text`` that is trained on: ``loss_start`` (code points before it) and
    ``loss_chars``.  The span holds the reply alone, without its markers.
    Turns after the last reply come as one more example with nothing to train
    on (``loss_chars`` null), so that no turn is lost; a conversation without
    a reply is such a row alone.  An empty reply is an example with an empty
    span.
    """
    ordered = conversations_in_order(turns).withColumn("pieces", F.transform("turns", _rendered))
    last = F.size("turns") - 1
    replies = F.filter(F.transform("turns", lambda t, i: F.when(t["role"] == "assistant", i)),
                       lambda i: i.isNotNull())
    ends = F.when(F.coalesce(F.element_at("turns", -1)["role"] == "assistant", F.lit(False)), F.col("replies")
                  ).otherwise(F.concat("replies", F.array(last)))
    examples = ordered.withColumn("replies", replies).select(
        "conv_id", "turns", "pieces", F.posexplode(ends).alias("example", "at"))
    target = F.get("turns", F.col("at"))
    before = F.array_join(F.slice("pieces", F.lit(1), F.col("at")), "")
    is_reply = target["role"] == "assistant"
    head = F.length(_header(target["role"]))
    return examples.select(
        "conv_id", "example", F.concat(before, F.get("pieces", F.col("at"))).alias("text"),
        F.when(is_reply, F.length(before) + head).alias("loss_start"),
        F.when(is_reply, F.length(escape(target["text"]))).alias("loss_chars"))


def parsed_turns(text: Column) -> Column:
    """Read the turns (role, text) back from a formatted text."""
    # Escaped texts hold no end marker, so every marker ends a turn; nothing follows the last.
    blocks = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda block: block != "")

    def turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        rest = F.substring(block, F.length(role) + 2, F.length(block))
        role = F.substring(role, F.lit(len(TURN_START) + 1), F.length(role))
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
                        unescape(rest).alias("text"))

    return F.transform(blocks, turn)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back: per conversation its turns, trained text and size."""
    read = examples.select(
        "conv_id", "example", "text", F.length("text").alias("chars"),
        unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars"))).alias("loss"))
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.when(F.col("loss").isNotNull(), F.struct("example", "loss")))).alias("losses"))
    loss = F.array_join(F.transform("losses", lambda x: x["loss"]), "")
    return (whole.select("conv_id", parsed_turns(F.col("text")).alias("turns"), loss.alias("loss"), "formatted_chars")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
