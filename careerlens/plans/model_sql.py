"""Reference SQL (DuckDB dialect) for the skill vocabularies and multi-hot features."""

_TERMS = """
terms AS (
    SELECT 'held' AS kind, resume_id, i - 1 AS pos, skills[i] AS term
    FROM (SELECT resume_id, skills, unnest(range(1, len(skills) + 1)) AS i FROM resumes)
    WHERE skills[i] IS NOT NULL
    UNION ALL
    SELECT 'required', resume_id, i - 1, lines[i]
    FROM (SELECT resume_id, string_split(skills_required, chr(10)) AS lines,
                 unnest(range(1, len(string_split(skills_required, chr(10))) + 1)) AS i
          FROM resumes WHERE skills_required IS NOT NULL)
    WHERE lines[i] <> ''
),
firsts AS (
    SELECT kind, term, resume_id, pos FROM (
        SELECT *, row_number() OVER (PARTITION BY kind, term ORDER BY resume_id, pos) AS rn FROM terms
    ) WHERE rn = 1
),
vocab AS (
    SELECT kind, term, (row_number() OVER (PARTITION BY kind ORDER BY resume_id, pos) - 1)::INTEGER AS term_index
    FROM firsts
)
"""

SKILL_VOCABULARY_SQL = f"WITH {_TERMS} SELECT kind, term, term_index FROM vocab"

MULTI_HOT_FEATURES_SQL = f"""
WITH {_TERMS},
indices AS (
    SELECT t.resume_id, t.kind, list_sort(list(DISTINCT v.term_index)) AS idx
    FROM terms t JOIN vocab v ON v.kind = t.kind AND v.term = t.term
    GROUP BY t.resume_id, t.kind
)
SELECT r.resume_id,
       coalesce(h.idx, []::INTEGER[]) AS held_indices,
       coalesce(q.idx, []::INTEGER[]) AS required_indices,
       r.matched_score AS label
FROM resumes r
LEFT JOIN (SELECT * FROM indices WHERE kind = 'held') h ON h.resume_id = r.resume_id
LEFT JOIN (SELECT * FROM indices WHERE kind = 'required') q ON q.resume_id = r.resume_id
"""
