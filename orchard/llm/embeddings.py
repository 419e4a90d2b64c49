"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a code, the sides of random planes on which it lies,
and sorts the vectors of a label by it.  Vectors at a small angle agree in most
sides, so in some pass they agree in the leading ones and stand close together.
The order is cut into blocks of bounded size, and each vector is compared with its
own block and the blocks next to it.  Where more vectors share their leading bits
than two blocks hold, as a large group of near copies does, the window goes on
to the end of that run, one pair of blocks at a time, so no link is lost to the
bound.  The links of all passes are united.  The number of leading bits grows with
the table, and the number of passes with the bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.blocks import gather, roots, runs
from orchard.llm.components import connected_components
from orchard.tables import table
from orchard.workspace import stored

MIN_COSINE = 0.98
BLOCK_ROWS = 256
CODE_BITS = 48
MISSED = 1e-6  # chance that a pair just similar enough shares its leading bits in no pass


def plan_passes(n_vectors: int, cosine: float) -> tuple[int, int]:
    """(leading bits, passes) for the vectors of one label.

    Vectors that share the leading bits fill about a block.
    """
    bits = min(CODE_BITS, max(1, math.ceil(math.log2(max(n_vectors, 1) / BLOCK_ROWS))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def _codes(vectors: np.ndarray, passes: int) -> np.ndarray:
    """The code of each vector in each pass, as integers that sort like their bits."""
    planes = np.random.default_rng([7, vectors.shape[1]]).standard_normal((vectors.shape[1], passes * CODE_BITS))
    sides = (vectors @ planes > 0).reshape(len(vectors), passes, CODE_BITS)
    return sides @ (1 << np.arange(CODE_BITS)[::-1])


def _in_order(codes: DataFrame, bits: int) -> DataFrame:
    """Sort (id, label, pass, code) and number the blocks of that order.

    Returns id, label, pass, the leading bits as ``prefix``, ``block``, and in
    ``first`` and ``last`` the blocks up to which the row's window reaches.
    """
    order = ["pass", "label", "code", "id"]
    placed = stored(
        codes.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")),
        "vector-order",
    )
    # Rows are numbered within their partition; one shift for each makes that a place in the whole.
    parts = placed.groupBy("part").agg(F.min("row"), F.count("*")).orderBy("part").collect()
    before = np.cumsum([0, *(count for _, _, count in parts)]).tolist()
    shifts = [(part, start - row) for (part, row, _), start in zip(parts, before)]
    shifts = codes.sparkSession.createDataFrame(shifts, "part int, shift long")
    blocks = placed.join(F.broadcast(shifts), "part").select(
        "id",
        "label",
        "pass",
        F.shiftright("code", CODE_BITS - bits).alias("prefix"),
        F.floor((F.col("row") + F.col("shift")) / BLOCK_ROWS).alias("block"),
    )
    run = ["pass", "label", "prefix"]
    long_runs = blocks.groupBy(*run).agg(F.min("block").alias("start"), F.max("block").alias("end")).where("end > start + 1")
    return blocks.join(long_runs, run, "left").select(
        *blocks.columns,
        F.least("start", F.col("block") - 1).alias("first"),
        F.greatest("end", F.col("block") + 1).alias("last"),
    )


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and components of near-duplicate vectors (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and not null and their cosine
    is at least ``min_cosine``.  Vectors that are null, empty or zero or hold null
    or non-finite numbers, and vectors of different lengths, are not linked.
    Returns for every row vec_id, n_links (other rows linked directly),
    component_id (the least vec_id that links reach) and kept (whether that is
    its own).
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = (
        F.col("label").isNotNull()
        & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(numbers, lambda x: x != 0)
    )
    rows = vectors.select(
        "vec_id",
        F.col("label").cast("string").alias("label"),
        F.when(usable, numbers).alias("embedding"),
    ).withColumns({"h1": F.xxhash64("label", "embedding"), "h2": F.xxhash64(F.lit(1), "label", "embedding")})

    # Equal vectors are compared once and counted as often as they occur.
    distinct = stored(
        rows.where("embedding IS NOT NULL")
        .groupBy("h1", "h2")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.any_value("embedding").alias("embedding"),
            F.xxhash64(F.any_value("label"), F.size(F.any_value("embedding"))).alias("label"),
        ),
        "vectors",
    )
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, passes = plan_passes(largest, min_cosine)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("embedding").offsets.to_numpy())
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                codes = _codes(_matrix(own.column("embedding"), length), passes)
                yield own.select(["id", "label"]).append_column("codes", pa.array(list(codes), pa.list_(pa.int64())))

    codes = distinct.select("id", "label", "embedding").mapInArrow(encode, "id long, label long, codes array<long>")
    spots = _in_order(codes.select("id", "label", F.posexplode("codes").alias("pass", "code")), bits)
    spot = F.struct("pass", "block", "prefix", "first", "last")
    by_vector = spots.groupBy("id").agg(F.array_sort(F.collect_list(spot)).alias("spots"))
    block, other = F.col("spot.block"), F.col("other")
    windows = (
        distinct.join(by_vector, "id")
        .withColumn("spot", F.explode("spots"))
        .withColumn("other", F.explode(F.sequence("spot.first", "spot.last")))
        .where(block != other)
        .select(
            "id",
            "copies",
            "label",
            "embedding",
            "spot.pass",
            F.col("spots.block").alias("blocks"),
            F.col("spots.prefix").alias("prefixes"),
            F.least(block, other).alias("low"),
            F.greatest(block, other).alias("high"),
            (block < other).alias("in_low"),
        )
    )
    keys = ["label", "pass", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, keys):
            column = {name: run.column(name).combine_chunks() for name in run.column_names}
            ids, copies = column["id"].to_numpy(), column["copies"].to_numpy()
            unit = _matrix(column["embedding"], len(column["embedding"][0]))
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            linked = unit @ unit.T >= min_cosine
            np.fill_diagonal(linked, False)
            # Pairs within a block count where it meets the next one, as the lower of the two.
            low = column["in_low"].to_numpy(zero_copy_only=False)
            within = column["high"][0].as_py() == column["low"][0].as_py() + 1
            new = linked & ((low[:, None] | low) if within else (low[:, None] != low))
            # A pair counts in the first pass whose windows bring it together.
            blocks, prefixes = _matrix(column["blocks"], passes), _matrix(column["prefixes"], passes)
            for earlier in range(column["pass"][0].as_py()):
                apart = np.abs(blocks[:, earlier, None] - blocks[:, earlier]) > 1
                new &= apart & (prefixes[:, earlier, None] != prefixes[:, earlier])
            n_links, root = new @ copies, ids[roots(linked)]
            some = (n_links > 0) | (root != ids)
            yield pa.RecordBatch.from_pydict({"a": ids[some], "b": root[some], "n_links": n_links[some]})

    blocks = gather(windows, keys, "id")
    links = stored(blocks.mapInArrow(compare, "a long, b long, n_links long"), "links")
    return (
        rows.select("vec_id", "h1", "h2", F.col("embedding").isNotNull().alias("usable"))
        .join(distinct.select("h1", "h2", "id", "copies", F.lit(True).alias("usable")), ["h1", "h2", "usable"], "left")
        .join(links.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("n_links")), "id", "left")
        .join(connected_components(links), "id", "left")
        .select(
            "vec_id",
            (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(table(spark, folder, "embeddings"))
