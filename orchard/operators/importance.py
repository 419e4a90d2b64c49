"""How much a fitted model relies on each of its features."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.evaluate import ranking_quality
from orchard.operators.split import hash_fraction

_BLOCK_ROWS = 256  # rows that exchange their values, on average


def _with_partners(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """(label, own, other): each row's features, and those of another row picked at random.

    A hash deals the rows into small blocks and orders them there; each takes the values
    of the row half a block further on, so every row's values are also used once.
    """
    blocks = rows.count() // _BLOCK_ROWS + 1
    u = hash_fraction([key], seed) * blocks
    block = rows.groupBy(F.floor(u).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct(u.alias("u"), F.col(key).alias("key"), "label", "own"))).alias("rows")
    )
    pairs = "transform(rows, (r, i) -> struct(r.label, r.own, rows[(i + size(rows) div 2) % size(rows)].own AS other))"
    return block.select(F.inline(F.expr(pairs)))


def permutation_importance(
    rows: DataFrame, features: Sequence[str], score: Callable[[DataFrame], DataFrame], key: str, seed: int = 1
) -> DataFrame:
    """Rank features by the ranking quality that is lost when their values are shuffled among rows.

    ``rows`` has a unique ``key``, a 0/1 ``label`` and the features.  ``score`` adds a
    column ``score`` to rows with a ``features`` vector; it should take a bounded number of
    values, such as a rounded probability, because rows are counted by score.  Returns rank, feature,
    importance and auc, the quality with all values in place.  Both are NULL unless
    there are rows of both labels; equal importances are ordered by feature.
    """
    own = F.array(*[F.col(c).cast("double") for c in features])
    paired = _with_partners(rows.select(key, F.col("label").cast("double"), own.alias("own")), key, seed)
    # Shuffled feature number -1 is none: the rows as they are.
    changed = "transform(own, (x, i) -> if(i = shuffled, other[i], x))"
    variants = paired.select(
        "label", "own", "other", F.explode(F.sequence(F.lit(-1), F.lit(len(features) - 1))).alias("shuffled")
    ).select("label", "shuffled", array_to_vector(F.expr(changed)).alias("features"))
    # One row for each feature, and one for all in place.
    quality = {r["shuffled"]: r["auc"] for r in ranking_quality(score(variants), by=["shuffled"]).collect()}
    auc = quality.get(-1)
    lost = [(name, None if auc is None else auc - quality[i]) for i, name in enumerate(features)]
    lost.sort(key=lambda x: (-(x[1] or 0.0), x[0]))
    return rows.sparkSession.createDataFrame(
        [(rank, name, importance, auc) for rank, (name, importance) in enumerate(lost, 1)],
        "rank int, feature string, importance double, auc double",
    )
