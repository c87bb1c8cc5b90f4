"""Vector helpers as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def cosine_similarity(a: Column, b: Column) -> Column:
    """Cosine of two numeric arrays; 0.0 when either is null, empty, all zeros or holds a null,
    or when their lengths differ."""
    norm_a = F.sqrt(_dot(a, a))
    norm_b = F.sqrt(_dot(b, b))
    usable = (a.isNotNull() & b.isNotNull() & (F.size(a) == F.size(b)) & (F.size(a) > 0)
              & ~F.exists(a, lambda x: x.isNull()) & ~F.exists(b, lambda x: x.isNull()))
    value = F.try_divide(_dot(a, b), norm_a * norm_b)
    return F.when(usable & (norm_a > 0) & (norm_b > 0), value).otherwise(F.lit(0.0))
