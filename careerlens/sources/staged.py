"""Staged feed files: one JSON array of posting records per file.

A file loads only if its text, as a whole, is a JSON array of objects; a missing file (null
payload), a cut-off array or any other text loads nothing and is listed as skipped.  A file is
cut into its records inside one task; the records are parsed after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.sources.json_records import Record, is_object, once, parsed_record, records_of, whole_value
from careerlens.sources.tables import POSTING_FIELDS


def _records(payload: Column) -> Column:
    return once(records_of(whole_value(payload)), lambda records: F.when(F.forall(records, is_object), records))


def batch_status(batches: DataFrame) -> DataFrame:
    """Per batch: whether it loads, why not, and how many records it holds."""
    parsed = batches.withColumn("_records", _records(F.col("payload")))
    return parsed.select(
        "batch_id", "staged_at", "file_name",
        F.when(F.col("payload").isNull(), F.lit("missing"))
        .when(F.col("_records").isNull(), F.lit("malformed")).alias("skip_reason"),
        F.coalesce(F.size("_records"), F.lit(0)).alias("records"),
    )


def staged_batch_records(batches: DataFrame) -> DataFrame:
    """One row per record of every loadable batch, in file order, with its id verdict."""
    cut = batches.select("batch_id", "staged_at", F.posexplode(_records(F.col("payload"))).alias("position", "record")) \
        .withColumn("record", parsed_record(F.col("record"), POSTING_FIELDS))
    record = Record(F.col("record"))
    raw_id, reason, usable = record.id_verdict()
    return cut.select(
        "batch_id", "staged_at", F.col("position").cast("int").alias("position"),
        raw_id.alias("raw_id"), reason.alias("id_reason"), usable.alias("usable_id"),
        *[record.text(field).alias(field) for field in POSTING_FIELDS if field != "id"])
