"""Readers and writers for raw export files: headed CSV, JSON arrays, JSON lines.

Raw exports are read once at the edge and converted; everything downstream reads Parquet.
A multi-line CSV or a JSON array cannot be split inside one file, so each such file is one
task; many files read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.sources.csv_exports import nulls_for_missing
from careerlens.sources.tables import POSTING_FIELDS

# The fields of a résumé record that matching reads.
MATCHING_FIELDS = ("career_objective string, skills array<string>, job_position_name string, "
                   "responsibilities_1 string, matched_score double")


def unique_headers(names: list[str]) -> list[str]:
    """Header names as a CSV export tool writes them: an empty header is ``Unnamed: i`` and
    a repeated header ``x`` becomes ``x.1``, ``x.2`` in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for i, name in enumerate(names):
        name = name if name not in (None, "") else f"Unnamed: {i}"
        if name in seen:
            seen[name] += 1
            candidate = f"{name}.{seen[name]}"
            while candidate in seen:
                seen[name] += 1
                candidate = f"{name}.{seen[name]}"
            seen[candidate] = 0
            out.append(candidate)
        else:
            seen[name] = 0
            out.append(name)
    return out


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV with quoted multi-line cells; whole-cell missing tokens become null.

    Cells are read as text unless ``schema`` is given; header names are made unique by
    position (``x``, ``x.1``) so a repeated header is kept.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    if schema is not None:
        return nulls_for_missing(reader.schema(schema).csv(path), [f.name for f in schema.fields
                                                                   if isinstance(f.dataType, T.StringType)])
    raw = reader.option("inferSchema", False).csv(path)
    header = spark.read.option("multiLine", True).option("escape", '"').csv(path).first()
    names = unique_headers(list(header) if header is not None else raw.columns)
    return nulls_for_missing(raw.toDF(*names[: len(raw.columns)]))


def read_postings_json(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """The ten posting fields of files that hold one JSON array each, or one record a line.

    Ids may be numbers or digit strings within 64 bits; others become null.
    """
    fields = ", ".join(f"{field} string" for field in POSTING_FIELDS)
    raw = spark.read.schema(fields).option("multiLine", not lines).json(path)
    number = F.when(F.col("id").rlike(r"^-?[0-9]+\z"), F.col("id")).try_cast("long")
    return raw.withColumn("id", number)


def read_resumes_json(spark: SparkSession, path: str, schema: T.StructType | str = MATCHING_FIELDS,
                      lines: bool = False) -> DataFrame:
    """The fields of ``schema`` from nested résumé records, stored like postings."""
    return spark.read.schema(schema).option("multiLine", not lines).json(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write records as JSON lines, keeping null fields as explicit nulls."""
    df.write.option("ignoreNullFields", "false").json(path)
