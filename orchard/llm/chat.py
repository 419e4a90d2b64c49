"""Rendering logged conversations as training text, without their earlier snapshots.

A chat log often holds a conversation once after every turn.  Each turn gets a
hash of the whole conversation up to it; a conversation whose last hash is the
hash of an earlier turn elsewhere is a snapshot of a longer one and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.tables import table

PART_TURNS = 256  # turn numbers rendered as one text


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of conversations that are no part of a longer one.

    ``turns`` has conv_id, turn, role and text.  Of equal conversations the one
    with the least conv_id stays, and n_copies counts them.  Rows without conv_id
    or turn are not part of a conversation; repeated rows count once; several
    texts at one turn belong together.  A null role or text equals an empty one.
    """
    # Two hashes of 64 bits, so that different conversations do not meet by chance.
    turn = "turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = (
        turns.where("conv_id IS NOT NULL AND turn IS NOT NULL")
        .select(
            "conv_id",
            "turn",
            F.xxhash64(*turn).alias("one"),
            F.xxhash64(F.lit("two"), *turn).alias("two"),
            F.floor(F.col("turn") / PART_TURNS).alias("part"),
        )
        .distinct()
    )
    # The hash of a prefix is the exclusive-or of its turns' hashes, which hold
    # the turn number.  Long conversations are added up part by part.
    parts = own.groupBy("conv_id", "part").agg(
        F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), F.count("*").alias("n")
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    before = parts.select(
        "conv_id",
        "part",
        F.coalesce(F.bit_xor("one").over(earlier), F.lit(0)).alias("one0"),
        F.coalesce(F.bit_xor("two").over(earlier), F.lit(0)).alias("two0"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n0"),
        F.sum("n").over(whole).alias("total"),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn")
    prefixes = (
        own.select(
            "conv_id",
            "part",
            F.bit_xor("one").over(so_far).alias("one"),
            F.bit_xor("two").over(so_far).alias("two"),
            F.count("*").over(so_far).alias("n"),
        )
        .join(before, ["conv_id", "part"])
        .where("n0 + n < total")
        .selectExpr("n0 + n AS n_turns", "one ^ one0 AS one", "two ^ two0 AS two")
        .distinct()
    )
    return (
        parts.groupBy("conv_id")
        .agg(F.sum("n").alias("n_turns"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
        .groupBy("n_turns", "one", "two")
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(prefixes, ["n_turns", "one", "two"], "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def render_conversations(turns: DataFrame) -> DataFrame:
    """Maximal conversations as text with role marks, one row for each ``PART_TURNS`` turns.

    Columns: conv_id, part (0 for all but very long conversations), n_turns and
    n_copies of the whole conversation, and text.  A null role is written as
    ``unknown`` and a null text as an empty one.  Role marks within a role or text get
    a backslash (``<\\|im_start|>``), so that no text can pass for a turn of its own.
    """
    role, text = (
        F.replace(F.coalesce(c, F.lit(other)), F.lit("<|im_"), F.lit("<\\|im_")).alias(c)
        for c, other in (("role", "unknown"), ("text", ""))
    )
    message = F.struct("turn", role, text)
    return (
        turns.where("turn IS NOT NULL")
        .select("conv_id", "turn", "role", "text")
        .join(maximal_conversations(turns), "conv_id")
        .groupBy("conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part"), "n_turns", "n_copies")
        .agg(F.array_sort(F.collect_set(message)).alias("messages"))
        .select(
            "conv_id",
            "part",
            "n_turns",
            "n_copies",
            F.array_join(
                F.transform(
                    "messages",
                    lambda m: F.concat(F.lit("<|im_start|>"), m["role"], F.lit("\n"), m["text"], F.lit("<|im_end|>\n")),
                ),
                "",
            ).alias("text"),
        )
    )


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is no snapshot of a longer one, as training text."""
    return render_conversations(table(spark, folder, "conversations"))
