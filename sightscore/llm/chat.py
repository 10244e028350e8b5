"""Logged conversations made into training texts.

A chat client often logs a conversation again after every turn, so most logged
conversations are beginnings of longer ones. Each turn gets a rolling hash of
all turns up to it. A conversation whose last hash is also the hash of an
earlier turn elsewhere is such a beginning and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightscore.llm.common import stored

# ChatML, a public format: the role on the first line, then the text.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns of conversations with an id, exact repeats dropped, numbered from 1 in each."""
    rows = turns.select("conv_id", "turn", "role", "text").filter("conv_id is not null").distinct()
    return rows.withColumn("n", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that aren't the beginning of a longer one.

    Turns are compared by role and text, in the order of ``turn`` (nulls first,
    ties by role and text). Of equal conversations the smallest id stays.
    """
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    rolling = [
        F.bit_xor(F.xxhash64(F.lit(salt), "n", "role", F.col("role").isNull(), "text", F.col("text").isNull())).over(so_far)
        for salt in (1, 2)
    ]
    last = F.lead("n").over(Window.partitionBy("conv_id").orderBy("n")).isNull()
    hashed = _numbered(turns).select("conv_id", "n", rolling[0].alias("h1"), rolling[1].alias("h2"), last.alias("last"))
    hashed = stored(hashed, "turn-hashes")
    whole = hashed.filter("last").groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    beginnings = hashed.filter("not last").select("n", "h1", "h2").distinct()
    return whole.join(beginnings, ["n", "h1", "h2"], "left_anti").select("conv_id")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each maximal conversation as one text: ``conv_id``, ``n_turns``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns without
    ``conv_id`` belong to no conversation and are left out. A null role or text
    counts as empty. Markers of the format inside a text are taken out, so that
    a text can't open or close a turn.
    """
    kept = stored(maximal_conversations(turns), "maximal-conversations")
    clean = lambda c: F.regexp_replace(F.coalesce(c, F.lit("")), r"<\|im_(start|end)\|>", "")
    turn = F.concat(F.lit(TURN_START), clean(F.col("role")), F.lit("\n"), clean(F.col("text")), F.lit(TURN_END + "\n"))
    rows = _numbered(turns).join(kept, "conv_id").select("conv_id", F.struct("n", turn.alias("turn")).alias("one"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all")).select(
        "conv_id", F.size("all").cast("long").alias("n_turns"), F.array_join("all.turn", "").alias("text")
    )
