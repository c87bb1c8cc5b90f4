"""Reports over converted résumé records.

The daily report charts five datasets: the most common skills, languages, majors and degrees,
and the proficiency levels of one language.  Each is an unwind of one nested array, a count
per label and a top ``n``; labels are exact text, so case and blank variants stay apart.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.operators.counting import by_count, count_labels, top_labels

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("count", T.LongType()),
])


def _section_labels(resumes: DataFrame, section: str, field: str | None) -> DataFrame:
    element = F.explode(section).alias("e")
    labels = resumes.select(element)
    value = F.col("e") if field is None else F.col("e").getField(field)
    return labels.select(value.cast("string").alias("label"))


def skill_counts(resumes: DataFrame) -> DataFrame:
    """Occurrences of every skill, most frequent first; repeats within a résumé count."""
    labels = _section_labels(resumes, "skills", None)
    return count_labels(labels).orderBy(*by_count()).select(
        F.col("label").alias("skill"), "count"
    )


def top_skills(resumes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent skill elements, the null skill dropped after the limit."""
    return top_labels(_section_labels(resumes, "skills", None), n)


def top_languages(resumes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent ``languages.languages`` values."""
    return top_labels(_section_labels(resumes, "languages", "languages"), n)


def top_majors(resumes: DataFrame, n: int = 5, exclude: Iterable[str] = ()) -> DataFrame:
    """The ``n`` most frequent majors; ``exclude`` removes labels before ranking.

    ``'N/A'`` is an ordinary label unless it is excluded.
    """
    labels = _section_labels(resumes, "education", "major_field_of_studies")
    excluded = list(exclude)
    if excluded:
        labels = labels.filter(F.col("label").isNull() | ~F.col("label").isin(excluded))
    return top_labels(labels, n)


def top_degrees(resumes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent ``education.degree_names`` values."""
    return top_labels(_section_labels(resumes, "education", "degree_names"), n)


def language_proficiency(resumes: DataFrame, language: str = "English") -> DataFrame:
    """Count language entries per proficiency level for one language (exact match)."""
    entries = resumes.select(F.explode("languages").alias("e"))
    matching = entries.filter(F.col("e.languages") == F.lit(language))
    labels = matching.select(F.col("e.proficiency_levels").alias("label"))
    counted = count_labels(labels)
    return counted.filter(F.col("label").isNotNull()).orderBy(*by_count())


def avg_score_by_education_count(resumes: DataFrame) -> DataFrame:
    """Mean ``matched_score`` per number of education entries, highest mean first.

    A null education array forms its own group with a null count.
    """
    size = F.when(F.col("education").isNull(), F.lit(None)).otherwise(F.size("education"))
    grouped = resumes.groupBy(size.cast("int").alias("education_count"))
    result = grouped.agg(F.avg("matched_score").alias("avg_score"))
    return result.orderBy(F.col("avg_score").desc_nulls_last(), F.col("education_count").asc_nulls_first())


EXPERIENCE_FIELDS = [
    "professional_company_names", "company_urls", "start_dates", "end_dates",
    "related_skils_in_job", "positions", "locations", "responsibilities",
]


def experience_entries(resumes: DataFrame) -> DataFrame:
    """One row per work-experience element with its 0-based position and fields unpacked."""
    exploded = resumes.select("resume_id", F.posexplode("experience").alias("entry_index", "e"))
    return exploded.select(
        "resume_id",
        F.col("entry_index").cast("int").alias("entry_index"),
        *[F.col("e").getField(f).alias(f) for f in EXPERIENCE_FIELDS],
    )


ReportBuilder = Callable[[DataFrame], DataFrame]


def report_builders(n: int = 5, language: str = "English") -> dict[str, ReportBuilder]:
    """The five chart datasets of the daily report, by report name."""
    return {
        "top_skills": lambda r: top_skills(r, n),
        "top_languages": lambda r: top_languages(r, n),
        "english_proficiency": lambda r: language_proficiency(r, language),
        "top_majors": lambda r: top_majors(r, n),
        "top_degrees": lambda r: top_degrees(r, n),
    }


def resume_report(resumes: DataFrame, n: int = 5, language: str = "English") -> DataFrame:
    """The five chart datasets as one ``(report, label, count)`` table.

    A report whose plan cannot be built (for instance because a section is missing from the
    input) is logged and left out; the others are unaffected.
    """
    parts = []
    for name, build in report_builders(n, language).items():
        try:
            part = build(resumes)
        except AnalysisException as err:
            log.warning("report %s skipped: %s", name, err)
            continue
        parts.append(part.select(F.lit(name).alias("report"), F.col("label").cast("string"),
                                 F.col("count").cast("long")))
    if not parts:
        return resumes.sparkSession.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
