"""Reference SQL (DuckDB dialect) stating what the feed jobs return."""

from careerlens.plans.matching_sql import recommend_sql
from careerlens.plans.posting_sql import regional_posting_report_sql

TEXT_FIELDS = ["title", "company", "location", "date", "url", "description", "salary", "source", "type"]

# Feed key of each staged posting field.
_FEED_KEYS = {"title": "title", "company": "company", "date": "updated", "url": "link",
              "description": "snippet", "salary": "salary", "source": "source", "type": "type"}


def _field(element: str, key: str) -> str:
    return (f"CASE WHEN NOT json_exists({element}, '$.{key}') THEN '' "
            f"WHEN json_type({element}, '$.{key}') = 'NULL' THEN NULL "
            f"ELSE json_extract_string({element}, '$.{key}') END")


def _id_reason(element: str) -> str:
    kind = f"json_type({element}, '$.id')"
    text = f"({element} ->> '$.id')"
    numeric = f"({kind} IN ('BIGINT', 'UBIGINT') OR ({kind} = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+')))"
    return (f"CASE WHEN NOT json_exists({element}, '$.id') THEN 'absent' "
            f"WHEN {kind} = 'NULL' THEN 'null' "
            f"WHEN {kind} = 'VARCHAR' AND {text} = '' THEN 'empty' "
            f"WHEN NOT {numeric} OR TRY_CAST({text} AS BIGINT) IS NULL THEN 'invalid' "
            f"WHEN TRY_CAST({text} AS BIGINT) = 0 THEN 'zero' ELSE 'usable' END")


_PAGES = """
pages AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY crawl_id, location, page
                                     ORDER BY fetched_at, body NULLS FIRST) AS rn
        FROM feed_pages
    ) WHERE rn = 1
),
objects AS (
    SELECT *, coalesce(body IS NOT NULL AND json_valid(body)
                       AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object
    FROM pages
),
counted AS (
    SELECT *, CASE WHEN is_object AND json_type(body, '$.jobs') = 'ARRAY'
                   THEN json_array_length(body, '$.jobs') ELSE 0 END AS n_jobs
    FROM objects
),
flagged AS (
    SELECT *, CASE WHEN status <> 200 THEN 'status' WHEN NOT is_object THEN 'malformed'
                   WHEN n_jobs = 0 THEN 'empty' END AS stop_reason
    FROM counted
),
stops AS (
    SELECT crawl_id, location, min(page) FILTER (WHERE stop_reason IS NOT NULL) AS stop_page
    FROM flagged GROUP BY crawl_id, location
),
marked AS (
    SELECT f.*, s.stop_page, (s.stop_page IS NULL OR f.page < s.stop_page) AS kept
    FROM flagged f JOIN stops s USING (crawl_id, location)
),
elements AS (
    SELECT crawl_id, location, location_order, page, unnest(jobs) AS e,
           (generate_subscripts(jobs, 1) - 1)::INTEGER AS position
    FROM (SELECT *, json_extract(body, '$.jobs[*]') AS jobs FROM marked WHERE kept AND n_jobs > 0)
),
records AS (
    SELECT crawl_id, location_order, page, position,
           CASE WHEN NOT json_exists(e, '$.id') THEN '' ELSE e ->> '$.id' END AS raw_id,
           {reason} AS reason,
           TRY_CAST(e ->> '$.id' AS BIGINT) AS id_value,
           {title} AS title, {company} AS company, location, {date} AS date, {url} AS url,
           {description} AS description, {salary} AS salary, {source} AS source, {type} AS type
    FROM elements
),
starts AS (SELECT crawl_id, min(fetched_at) AS crawl_start FROM feed_pages GROUP BY crawl_id)
""".format(reason=_id_reason("e"), **{f: _field("e", k) for f, k in _FEED_KEYS.items()})

FEED_CRAWL_SUMMARY_SQL = f"""
WITH {_PAGES}
SELECT crawl_id, location, min(location_order) AS location_order,
       count(*)::BIGINT AS pages_landed,
       count(*) FILTER (WHERE kept)::BIGINT AS pages_kept,
       coalesce(sum(n_jobs) FILTER (WHERE kept), 0)::BIGINT AS jobs_kept,
       max(stop_page) AS stop_page,
       max(stop_reason) FILTER (WHERE page = stop_page) AS stop_reason,
       max(status) FILTER (WHERE page = stop_page) AS stop_status,
       count(*) FILTER (WHERE page > stop_page)::BIGINT AS pages_after_stop
FROM marked GROUP BY crawl_id, location
"""

USABLE_ID_REJECTS_SQL = f"""
WITH {_PAGES}
SELECT reason, count(*)::BIGINT AS elements FROM records GROUP BY reason
"""

STAGE_FEED_POSTINGS_SQL = f"""
WITH {_PAGES}
SELECT crawl_id, location_order, page, position, raw_id, {", ".join(TEXT_FIELDS)} FROM records
"""

_FIRSTS = f"""
firsts AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY id_value ORDER BY s.crawl_start, r.crawl_id,
                                       r.location_order, r.page, r.position) AS first_rank,
               count(*) OVER (PARTITION BY id_value) AS sightings
        FROM records r JOIN starts s USING (crawl_id) WHERE reason = 'usable'
    ) WHERE first_rank = 1
)
"""

FEED_UNIQUE_POSTINGS_SQL = f"""
WITH {_PAGES}, {_FIRSTS}
SELECT id_value AS id, {", ".join(TEXT_FIELDS)}, sightings::BIGINT AS sightings FROM firsts
"""

INGEST_POSTINGS_SQL = f"""
WITH {_PAGES}, {_FIRSTS}
SELECT id_value AS id, {", ".join(TEXT_FIELDS)} FROM firsts
WHERE id_value NOT IN (SELECT id FROM postings)
"""

UPDATED_STORE_SQL = f"""
SELECT id, {", ".join(TEXT_FIELDS)} FROM postings
UNION ALL SELECT * FROM ({INGEST_POSTINGS_SQL})
"""

_BATCH_RECORDS = """
loadable AS (
    SELECT batch_id, staged_at, json_extract(payload, '$[*]') AS recs FROM staged_batches
    WHERE payload IS NOT NULL AND json_valid(payload)
      AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' END
),
objects_only AS (
    SELECT * FROM loadable
    WHERE coalesce(list_bool_and(list_transform(recs, lambda r: json_type(r) = 'OBJECT')), true)
),
batch_records AS (
    SELECT batch_id, staged_at, unnest(recs) AS e, generate_subscripts(recs, 1) - 1 AS position
    FROM objects_only
),
staged AS (
    SELECT batch_id, staged_at, position, {reason} AS reason, TRY_CAST(e ->> '$.id' AS BIGINT) AS id_value,
           {fields}
    FROM batch_records
)
""".format(reason=_id_reason("e"), fields=", ".join(f"{_field('e', f)} AS {f}" for f in TEXT_FIELDS))

LOAD_STAGED_BATCHES_SQL = f"""
WITH {_BATCH_RECORDS},
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id_value ORDER BY staged_at, batch_id, position) AS rn
        FROM staged WHERE reason = 'usable'
    ) WHERE rn = 1
)
SELECT batch_id, id_value AS id, {", ".join(TEXT_FIELDS)} FROM firsts
WHERE id_value NOT IN (SELECT id FROM postings)
"""

STAGED_POSTINGS_SQL = f"""
WITH {_BATCH_RECORDS}
SELECT CASE WHEN reason = 'usable' THEN id_value END AS id, {", ".join(TEXT_FIELDS)} FROM staged
"""

INGEST_AND_RECOMMEND_SQL = recommend_sql(f"({UPDATED_STORE_SQL})")

INGEST_AND_REGIONAL_REPORT_SQL = regional_posting_report_sql(f"({UPDATED_STORE_SQL})")

RECOMMEND_FROM_STAGED_SQL = recommend_sql(
    f"(SELECT DISTINCT * FROM ({STAGED_POSTINGS_SQL}))",
    tie_order="id ASC NULLS FIRST, " + ", ".join(f"{f} ASC NULLS FIRST" for f in TEXT_FIELDS),
)
