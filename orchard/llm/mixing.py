"""Interleaving the documents of several sources at target weights.

Documents of a source are dealt into blocks.  With weight w, block i of a source
may not come before slot i / w and must come before slot (i + 1) / w; taking at
each slot the released block with the earliest deadline (Pfair scheduling) keeps
every source within one block of its share at every point of the order.

Weights are never rounded to a short cycle, so the order does not repeat.  It is
worked out in stretches of slots, each on its own: which blocks were taken before
a stretch follows from the weights alone (see ``_START``).  Documents are numbered
within their source by counts of small hash ranges: no source is ever sorted or
numbered in one task.  When a source runs out, its slots stay empty and the others
go on at their shares of what is left.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.tables import table

BLOCK_DOCS = 4
_STRETCH = 100  # slots that are worked out together, and more if a source is lighter than one in so many
_LONGEST = 2000
_UNIT = 1 << 36  # the sum of all weights, give or take their rounding
_RANGE_ROWS = 512  # documents that are numbered together
_HASHES = 1 << 30


# In both expressions a stretch starts at time 0, and a source of weight p / total
# is r / total of a block past its last whole one.  Its next block, number 0, is
# then open: released before the stretch and due within or after it.
#
# Taking the earliest deadline first gives every block a slot that can have one
# without displacing blocks of earlier deadlines.  So an open block was taken before
# the stretch if, for every b from its release on back, the last b slots have room
# for it beside the blocks that had to be taken in them (room[b - 1] counts what is
# left).  All slots were filled, so as many open blocks were taken as their parts add up to.
_START = """
aggregate(
  array_sort(filter(
    transform(sources, (s, k) -> struct((total - s.r + s.p - 1) div s.p AS deadline, k AS k, (s.r + s.p - 1) div s.p AS back)),
    x -> x.back > 0
  )),
  struct(
    transform(
      sequence(1L, greatest(1L, array_max(transform(sources, s -> (s.r + s.p - 1) div s.p)))),
      b -> least(
        b - aggregate(sources, 0L, (n, s) -> n + greatest(0L, s.p * b - s.r) div total),
        aggregate(sources, 0L, (n, s) -> n + s.r) div total
      )
    ) AS room,
    transform(sources, s -> 0L) AS taken
  ),
  (state, x) -> if(
    array_min(slice(state.room, CAST(x.back AS int), size(state.room))) < 1,
    state,
    struct(
      transform(state.room, (free, i) -> if(i + 1 >= x.back, free - 1, free)) AS room,
      transform(state.taken, (n, k) -> if(k = x.k, 1L, n)) AS taken
    )
  ),
  state -> state.taken
)"""

# The source k and its block n of every slot, as n * sources + k: of the released blocks, that with the earliest deadline.
_ORDER = """
aggregate(
  sequence(0L, stretch - 1),
  struct(taken, CAST(array() AS array<bigint>) AS order),
  (state, slot) -> transform(
    array(array_min(transform(sources, (s, k) -> if(
      state.taken[k] * total - s.r < s.p * (slot + 1),
      struct(((state.taken[k] + 1) * total - s.r + s.p - 1) div s.p AS deadline, k AS k),
      NULL
    ))).k),
    first -> struct(
      transform(state.taken, (n, k) -> if(k = first, n + 1, n)) AS taken,
      concat(state.order, array(state.taken[first] * size(sources) + first)) AS order
    )
  )[0],
  state -> state.order
)"""


def _weights(docs: DataFrame, weights: Mapping[str, float] | None) -> DataFrame:
    """(origin, docs, p): the size of each source and its weight in whole units."""
    sizes = docs.groupBy("origin").agg(F.count("*").alias("docs")).withColumn("weight", F.sqrt("docs"))
    if weights:
        given = F.coalesce(*(F.when(F.col("origin") == f"={k}", F.lit(float(w))) for k, w in weights.items()))
        sizes = sizes.withColumn("weight", F.coalesce(given, F.lit(float(min(weights.values())))))
    units = F.round(F.col("weight") * _UNIT / F.sum("weight").over(Window.partitionBy())).cast("long")
    return sizes.select("origin", "docs", F.greatest(units, F.lit(1)).alias("p"))


def _schedule(weights: DataFrame, block_docs: int) -> DataFrame:
    """(origin, block, release, deadline, slot) of all blocks that have documents."""
    one = weights.agg(
        F.array_sort(F.collect_list(F.struct("origin", "p", "docs"))).alias("all"), F.sum("p").alias("total")
    )
    # A light source's block stays open for long; stretches of that length keep the look back in proportion.
    last, lightest = weights.agg(
        F.max((F.col("docs") / block_docs + 2) / F.col("p")) * F.sum("p"), F.sum("p") / F.min("p")
    ).first()
    stretch = min(max(_STRETCH, int(lightest or 0)), _LONGEST)
    count = int((last or 0) / stretch) + 1
    spark = weights.sparkSession
    done = "CAST(s.p AS decimal(19, 0)) * CAST(start AS decimal(19, 0))"
    return (
        spark.range(0, count, 1, min(count, 4 * spark.sparkContext.defaultParallelism))
        .select((F.col("id") * stretch).alias("start"), F.lit(stretch).cast("long").alias("stretch"))
        .join(F.broadcast(one.where("total IS NOT NULL")))
        .withColumn(
            "sources",
            F.expr(
                "transform(all, s -> struct(s.origin AS origin, s.docs AS docs, s.p AS p,"
                f" {done} div total AS whole, CAST({done} % total AS bigint) AS r))"
            ),
        )
        .withColumn("taken", F.expr(_START))
        .select("start", "total", "sources", F.posexplode(F.expr(_ORDER)).alias("at", "x"))
        .select(
            "start",
            "total",
            "at",
            F.expr("x div size(sources)").alias("n"),
            F.expr("inline(array(sources[CAST(x % size(sources) AS int)]))"),
        )
        .select(
            "origin",
            F.expr("CAST(whole + n AS bigint)").alias("block"),
            F.expr("start + (n * total - r - pmod(n * total - r, p)) div p").alias("release"),
            F.expr("start + ((n + 1) * total - r + p - 1) div p").alias("deadline"),
            (F.col("start") + F.col("at")).alias("slot"),
            "docs",
        )
        .where(F.col("block") * block_docs < F.col("docs"))
        .drop("docs")
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Give every row of ``docs`` (doc_id, source; other columns stay) its place in the mixed order.

    ``weights`` maps sources to relative weights; one that it leaves out gets the
    least.  Without it, sources weigh the square root of their size.  Documents
    without a source are a source of their own.  The new column ``mix`` (in place
    of any such column) holds the document's block within its source, the block's
    release, deadline and slot, and the document's place in the block; ordering
    by slot and place mixes the sources.  Rows that repeat are separate documents.
    Weights must be above 0: leave a source out of ``docs`` to leave it out of the mix.
    Of equal deadlines, the source that comes first by name goes first.
    """
    if weights and not all(0 < w < float("inf") for w in weights.values()):
        raise ValueError("the weight of every source must be above 0 and finite")
    columns = [c for c in docs.columns if c != "mix"]
    origin = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    row = docs.select(
        F.struct(*columns).alias("row"), origin.alias("origin"), F.pmod(F.xxhash64("doc_id"), F.lit(_HASHES)).alias("h")
    )
    largest = row.groupBy("origin").count().agg(F.max("count")).first()[0] or 0
    ranges = largest // _RANGE_ROWS + 1
    row = row.withColumn("range", F.floor(F.col("h") * ranges / _HASHES))

    earlier = Window.partitionBy("origin").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = row.groupBy("origin", "range").count()
    before = sizes.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    first = F.floor(F.col("before") / block_docs)
    # The blocks of each range come as one row, so that documents are moved once.
    blocks = (
        before.withColumn(
            "block", F.explode(F.sequence(first, F.floor((F.col("before") + F.col("count") - 1) / block_docs)))
        )
        .join(_schedule(_weights(row, weights), block_docs), ["origin", "block"])
        .groupBy("origin", "range", "before")
        .agg(F.array_sort(F.collect_list(F.struct("block", "release", "deadline", "slot"))).alias("blocks"))
    )
    in_range = Window.partitionBy("origin", "range").orderBy("h", "row.doc_id")
    return (
        row.withColumn("n", F.row_number().over(in_range) - 1)
        .join(blocks, ["origin", "range"])
        .withColumn("n", F.col("n") + F.col("before"))
        .withColumn("block", F.col("blocks")[(F.floor(F.col("n") / block_docs) - first).cast("int")])
        .select("row.*", F.struct("block.*", F.pmod("n", F.lit(block_docs)).alias("place")).alias("mix"))
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in the mix of all sources."""
    docs = table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "mix.*")
