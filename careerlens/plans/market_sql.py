"""Reference SQL (DuckDB dialect) stating what the job-market reports return."""

from careerlens.functions.literals import NA_TOKENS

_MISSING = ", ".join(f"'{token}'" for token in NA_TOKENS)

_AMOUNT = r"\$(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?)(k?)"


def _value(amount: str) -> str:
    return (f"CAST(replace(replace(replace({amount}, '$', ''), ',', ''), 'k', '') AS DOUBLE) "
            f"* CASE WHEN {amount} LIKE '%k' THEN 1000 ELSE 1 END")


SALARY_BENCHMARK_SQL = rf"""
WITH jobs AS (
    SELECT title, salary FROM postings
    UNION ALL SELECT title, salary FROM job_listings
    UNION ALL SELECT job_title, salary_range FROM job_descriptions
),
plain AS (SELECT title, regexp_replace(lower(salary), '\s+', '', 'g') AS salary FROM jobs),
fitting AS (
    SELECT title, CASE WHEN salary LIKE '%hour' THEN 'hour' ELSE 'year' END AS period,
           regexp_extract_all(salary, '\$[0-9,.]+k?') AS amounts
    FROM plain
    WHERE regexp_full_match(salary, '{_AMOUNT}(-{_AMOUNT})?(perhour|anhour|peryear|ayear)?')
),
paid AS (SELECT title, period, list_avg(list_transform(amounts, lambda a: {_value('a')})) AS pay FROM fitting)
SELECT word, period, count(*) AS jobs, median(pay) AS median_pay
FROM (SELECT unnest(list_distinct(string_split_regex(lower(title), '\s+'))) AS word, period, pay FROM paid)
WHERE word <> '' GROUP BY word, period
"""

SKILL_GAP_REPORT_SQL = rf"""
WITH sets AS (
    SELECT resume_id,
           list_distinct(list_filter(list_transform(coalesce(skills, []),
               lambda s: trim(regexp_replace(lower(s), '\s+', ' ', 'g'))), lambda s: s <> '')) AS held,
           list_distinct(list_filter(list_transform(coalesce(string_split(skills_required, chr(10)), []),
               lambda s: trim(regexp_replace(lower(s), '\s+', ' ', 'g'))), lambda s: s <> '')) AS required
    FROM resumes
),
supply AS (
    SELECT skill, count(*) FILTER (list_contains(held, skill)) AS held,
           count(*) FILTER (list_contains(required, skill)) AS required,
           count(*) FILTER (list_contains(required, skill) AND NOT list_contains(held, skill)) AS missing
    FROM (SELECT *, unnest(list_distinct(list_concat(held, required))) AS skill FROM sets)
    GROUP BY skill
),
texts AS (
    SELECT ' ' || trim(regexp_replace(lower(skills), '\s+', ' ', 'g')) || ' ' AS text, count(*) AS n
    FROM job_descriptions
    WHERE skills NOT IN ({_MISSING})
    GROUP BY 1
)
SELECT skill, coalesce((SELECT sum(n) FROM texts WHERE contains(text, ' ' || skill || ' ')), 0)::BIGINT AS openings,
       held, required, missing
FROM supply
"""
