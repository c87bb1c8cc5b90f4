"""Cleaning of the raw CSV exports (job listings, job descriptions, résumés).

The exports arrive as all-text tables (one column per CSV header, ``_c0`` being the unnamed
index).  Missing-value tokens become nulls, list-valued résumé cells are zipped into nested
sections, and literal cells are decoded into typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.functions.literals import (
    is_missing,
    null_if_missing,
    parse_list_literal,
    parse_nested_list_literal,
    parse_string_set_literal,
    parse_text_map,
)

INDEX_COLUMNS = ["_c0", "Unnamed: 0"]


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the unnamed index column of a CSV export."""
    return df.drop(*[c for c in INDEX_COLUMNS if c in df.columns])


def nulls_for_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn whole-cell missing tokens into nulls in ``columns`` (all by default)."""
    targets = set(columns or df.columns)
    return df.select(*[null_if_missing(_column(c)).alias(c) if c in targets else _column(c) for c in df.columns])


def _column(name: str):
    """A top-level column by its exact name, even when the name holds a dot."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn floating-point NaN into null in the numeric ``columns`` (all float columns by default)."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    targets = floats & set(columns or floats)
    return df.select(*[F.when(~F.isnan(_column(c)), _column(c)).alias(c) if c in targets else _column(c)
                       for c in df.columns])


def clean_column_names(df: DataFrame) -> DataFrame:
    """Strip a leading byte-order mark from header names and turn ``x.1`` into ``x_1``."""
    names = [c.lstrip("\ufeff") for c in df.columns]
    names = [n.replace(".", "_") for n in names]
    return df.toDF(*names)


def coerce_numeric(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text cells to the given numeric types; cells that do not parse become null."""
    return df.select(*[_column(c).try_cast(types[c]).alias(c) if c in types else _column(c) for c in df.columns])


def decimal_number(text: Column) -> Column:
    """The value of a finite decimal number, else null; unlike a plain cast, no ``NaN`` or ``1d``."""
    value = F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def convert_job_listings(raw: DataFrame) -> DataFrame:
    """Listings with the index dropped and missing cells null; other text unchanged."""
    return nulls_for_missing(drop_index_column(raw))


JOB_DESCRIPTION_COLUMNS = [
    "job_id", "experience", "qualifications", "salary_range", "location", "country", "work_type",
    "company_size", "job_posting_date", "preference", "contact_person", "job_title", "role",
    "job_portal", "job_description", "benefits", "skills", "responsibilities", "company",
    "company_profile",
]


def convert_job_descriptions(raw: DataFrame) -> DataFrame:
    """Descriptions with a typed job id, decoded benefits and company profiles.

    ``job_id`` is digits, optionally followed by ``.0``; anything else is null.  ``benefits``
    becomes the sorted distinct strings of a set or list literal; ``company_profile`` a map
    from a JSON object or dict literal.  Undecodable cells become null and the row stays.
    """
    clean = nulls_for_missing(drop_index_column(raw))
    job_id = F.when(F.col("job_id").rlike(r"^[0-9]+(\.0)?\z"),
                    F.regexp_replace("job_id", r"\.0\z", "").try_cast("long"))
    typed = {
        "job_id": job_id,
        "benefits": parse_string_set_literal(F.col("benefits")),
        "company_profile": parse_text_map(F.col("company_profile")),
    }
    return clean.select(*[typed.get(c, F.col(c)).alias(c) for c in JOB_DESCRIPTION_COLUMNS])


# The list-valued résumé columns, grouped into the nested section each one belongs to.
RESUME_SECTIONS = {
    "education": ["educational_institution_name", "degree_names", "passing_years",
                  "educational_results", "result_types", "major_field_of_studies"],
    "experience": ["professional_company_names", "company_urls", "start_dates", "end_dates",
                   "related_skils_in_job", "positions", "locations", "responsibilities"],
    "extracurriculars": ["extra_curricular_activity_types", "extra_curricular_organization_names",
                         "extra_curricular_organization_links", "role_positions"],
    "languages": ["languages", "proficiency_levels"],
    "certifications": ["certification_providers", "certification_skills", "online_links",
                       "issue_dates", "expiry_dates"],
}
NESTED_LIST_COLUMNS = {"related_skils_in_job"}
LIST_COLUMNS = ["skills"] + [c for cols in RESUME_SECTIONS.values() for c in cols]


def _parsed(column: str):
    parser = parse_nested_list_literal if column in NESTED_LIST_COLUMNS else parse_list_literal
    return parser(null_if_missing(F.col(column)))


def list_cell_rejects(raw: DataFrame) -> DataFrame:
    """Per list-valued column: non-missing cells and those that are not one list literal."""
    checks = [
        F.struct(F.lit(c).alias("column_name"),
                 (~is_missing(F.col(c))).alias("present"),
                 _parsed(c)["is_list"].alias("is_list"))
        for c in LIST_COLUMNS
    ]
    cells = raw.select(F.explode(F.array(*checks)).alias("c")).select("c.*")
    return cells.groupBy("column_name").agg(
        F.count(F.when(F.col("present"), 1)).alias("cells"),
        F.count(F.when(F.col("present") & ~F.col("is_list"), 1)).alias("rejected"),
    )


def nest_parallel_lists(groups: dict[str, list[str]]):
    """For each group, its list-literal columns zipped by position into one array of structs.

    The longest list sets the length and shorter lists pad with nulls; a missing or
    unparsable list counts as empty.  Returns ``{group: Column}``.
    """
    sections = {}
    for section, cols in groups.items():
        arrays = []
        for c in cols:
            parsed = _parsed(c)
            empty = T.ArrayType(T.ArrayType(T.StringType())) if c in NESTED_LIST_COLUMNS else T.ArrayType(T.StringType())
            arrays.append(F.coalesce(F.when(parsed["is_list"], parsed["items"]), F.array().cast(empty)).alias(c))
        sections[section] = F.arrays_zip(*arrays)
    return sections


def convert_resumes(raw: DataFrame) -> DataFrame:
    """Flat résumé rows to nested records.

    ``skills``: a list literal gives its elements, ``[None]`` and missing cells give null, and
    any other text is kept as a one-element list.  Each section zips its list columns by
    position; the longest list sets the length, and a missing or unparsable list counts as
    empty.  ``matched_score`` becomes a double.
    """
    skills = _parsed("skills")
    skills_col = (
        F.when(is_missing(F.col("skills")), F.lit(None).cast("array<string>"))
        .when(skills["is_list"] & (skills["items"] == F.array(F.lit(None).cast("string"))),
              F.lit(None).cast("array<string>"))
        .when(skills["is_list"], skills["items"])
        .otherwise(F.array(F.col("skills")))
    )
    sections = nest_parallel_lists(RESUME_SECTIONS)
    text = lambda c: null_if_missing(F.col(c))
    return raw.select(
        text("address").alias("address"),
        text("career_objective").alias("career_objective"),
        skills_col.alias("skills"),
        *[sections[s].alias(s) for s in RESUME_SECTIONS],
        text("job_position_name").alias("job_position_name"),
        text("educational_requirements").alias("educationaL_requirements"),
        text("experiencere_requirement").alias("experiencere_requirement"),
        text("age_requirement").alias("age_requirement"),
        text("responsibilities_1").alias("responsibilities_1"),
        text("skills_required").alias("skills_required"),
        decimal_number(text("matched_score")).alias("matched_score"),
    )
