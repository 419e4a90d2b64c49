"""Between ordered numeric columns and MLlib vectors, without Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def assemble(cols: Sequence[str], absolute: bool = False) -> Column:
    """Ordered columns to a dense vector; ``absolute`` takes absolute values first.

    Multinomial Naive Bayes rejects negative features, hence the option.
    """
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    if absolute:
        arr = F.transform(arr, F.abs)
    return array_to_vector(arr)


def vector_to_columns(vector: str | Column, names: Sequence[str]) -> list[Column]:
    """A vector column back to one named double column per element."""
    arr = vector_to_array(F.col(vector) if isinstance(vector, str) else vector)
    return [F.get(arr, i).alias(name) for i, name in enumerate(names)]
