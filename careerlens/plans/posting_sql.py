"""Reference SQL (DuckDB dialect) stating what each regional posting report returns.

Each builder takes the posting rows to read (a table name or a parenthesized query).
"""


def regional_postings_sql(source: str = "postings") -> str:
    return f"""
SELECT * FROM {source}
WHERE contains(lower(location), 'california') OR lower(location) = 'ca'
"""


def title_word_counts_sql(source: str = "postings") -> str:
    return f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(title, ' ')) AS word FROM ({regional_postings_sql(source)}))
GROUP BY word HAVING count(*) > 5
"""


def job_type_distribution_sql(source: str = "postings") -> str:
    return f"""
SELECT type, count(*)::BIGINT AS count FROM ({regional_postings_sql(source)})
WHERE type IS DISTINCT FROM '' GROUP BY type
"""


def top_companies_sql(source: str = "postings") -> str:
    return f"""
WITH regional AS ({regional_postings_sql(source)}),
counts AS (
    SELECT company, count(*)::BIGINT AS job_count FROM regional GROUP BY company
    ORDER BY job_count DESC, company ASC NULLS FIRST LIMIT 10
),
titles AS (
    SELECT company, list(title ORDER BY title ASC NULLS FIRST) AS titles
    FROM (SELECT DISTINCT company, title FROM regional) GROUP BY company
)
SELECT c.company, c.job_count, t.titles
FROM counts c JOIN titles t ON c.company IS NOT DISTINCT FROM t.company
"""


_POSTED_AT = r"""
CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?)?')
     THEN try_strptime(
        CASE WHEN length(date) = 10 THEN date || 'T00:00:00.000000'
             WHEN length(date) = 19 THEN date || '.000000'
             ELSE rpad(substr(date, 1, 26), 26, '0') END,
        '%Y-%m-%dT%H:%M:%S.%f')
END
"""


def recent_postings_sql(source: str = "postings") -> str:
    return f"""
SELECT * FROM (
    SELECT *, ({_POSTED_AT})::TIMESTAMP AS posted_at FROM ({regional_postings_sql(source)})
) WHERE posted_at >= TIMESTAMP '2026-06-30 00:00:00' - INTERVAL 30 DAY
"""


def regional_posting_report_sql(source: str = "postings") -> str:
    return f"""
SELECT 'title_words' AS report, word AS label, count FROM ({title_word_counts_sql(source)})
UNION ALL SELECT 'job_types', type, count FROM ({job_type_distribution_sql(source)})
UNION ALL SELECT 'top_companies', company, job_count FROM ({top_companies_sql(source)})
UNION ALL SELECT 'recent', NULL, count(*)::BIGINT FROM ({recent_postings_sql(source)})
"""


REGIONAL_POSTINGS_SQL = regional_postings_sql()
TITLE_WORD_COUNTS_SQL = title_word_counts_sql()
JOB_TYPE_DISTRIBUTION_SQL = job_type_distribution_sql()
TOP_COMPANIES_SQL = top_companies_sql()
RECENT_POSTINGS_SQL = recent_postings_sql()
REGIONAL_POSTING_REPORT_SQL = regional_posting_report_sql()
