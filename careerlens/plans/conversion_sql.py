"""Reference SQL (DuckDB dialect) for the job-listing export cleaning."""

from careerlens.functions.literals import NA_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

_LISTING_COLUMNS = ["title", "company", "location", "salary", "rating", "date_posted", "job_link", "summary"]

CONVERT_JOB_LISTINGS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _LISTING_COLUMNS
) + " FROM job_listings"
