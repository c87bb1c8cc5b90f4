"""Bounded samples of large tables for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, total: int, size: int, ties: list[str]) -> DataFrame:
    """The ``size`` rows of ``rows`` whose ``doc_id`` has the smallest hashes, then by ``ties``.

    ``total`` is the number of rows, or an upper bound of it.  A bound on the hash that about four times
    ``size`` rows of ``total`` stay below is applied first, so that the task which picks the sample gets a
    few rows from each partition and not up to ``size``.  The sample is smaller than ``size`` where fewer
    rows stay below the bound, as when most of ``total`` is not in ``rows``.
    """
    place = F.xxhash64("doc_id")
    if total > 4 * size:
        rows = rows.filter(place < -(2 ** 63) + 2 ** 64 * 4 * size // total)
    return rows.orderBy(place, *ties).limit(size)
