"""Label counting shared by the résumé and posting reports.

All reports have one shape: turn each input row into zero or more labels, count rows per
label, rank by count, keep the first ``n``.  The count is a plain ``groupBy().count()``, which
Spark pre-aggregates on the map side, so a label that holds a third of all occurrences costs
no more than any other; only one row per distinct label crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unwind(df: DataFrame, array_col: str, alias: str | None = None) -> DataFrame:
    """One row per element of ``array_col``; null and empty arrays give no row.

    A null element still gives a row (its fields read as null), as a document store's
    unwind does.
    """
    return df.withColumn(alias or array_col, F.explode(array_col))


def count_labels(labels: DataFrame, label: str = "label") -> DataFrame:
    """``(label, count)`` with one row per distinct label, null included."""
    return labels.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def by_count(label: str = "label") -> list[Column]:
    """Descending count, then label ascending by code point with null first."""
    return [F.col("count").desc(), F.col(label).asc_nulls_first()]


def top_labels(labels: DataFrame, n: int, label: str = "label") -> DataFrame:
    """The ``n`` most frequent labels, then the null label dropped.

    The null label competes for a slot before it is removed, so fewer than ``n`` rows can
    remain.  Ties on the count go to the smaller label.
    """
    counted = count_labels(labels, label).orderBy(*by_count(label)).limit(n)
    return counted.filter(F.col(label).isNotNull())
