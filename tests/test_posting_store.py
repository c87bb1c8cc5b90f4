"""The posting store after compaction: same rows, fewer folders read, nothing lost by a stop."""

from __future__ import annotations

import pytest
from careerlens.plans import feed_jobs
from careerlens.sources.tables import read_table
from careerlens.workspace import new_run_dir


def test_crawls_load_the_same_rows_with_compactions(spark, data_root):
    data_dir = f"{data_root}/odd"
    pages = read_table(spark, data_dir, "feed_history")
    plain, compacted = [feed_jobs.ingest_crawls(
        pages, feed_jobs.store_for(spark, data_dir, new_run_dir(spark, "crawls")), after) for after in (99, 2)]
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, compacted.collect()))
