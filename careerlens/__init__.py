"""careerlens: résumé and job-posting analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   – readers for the landed tables, raw CSV exports, feed pages and staged files,
  and the JSON-lines sink.
* ``functions`` – ``Column -> Column`` helpers: word splitting, blank tests, literal decoding,
  date parsing, the hashed text encoder and cosine similarity.
* ``operators`` – ``DataFrame -> DataFrame`` building blocks: label counts, regional posting
  reports, title-overlap pooling, blocked similarity scoring and the append-only posting store.
* ``ml``        – skill vocabularies, multi-hot features, the repeatable split and the
  data-parallel score regressor.
* ``plans``     – end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
* ``streaming`` – Structured Streaming versions of feed ingestion and title-word counts.

Nothing here creates a SparkSession at import time or collects data rows to the driver.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python workers receive this package's functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
