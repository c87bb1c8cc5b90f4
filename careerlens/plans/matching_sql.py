"""Reference SQL (DuckDB dialect) stating what the matching jobs return."""


def encoder_sql(text: str) -> str:
    """The default text encoder as a DuckDB expression over the column ``text``."""
    buckets = (
        f"list_transform(list_slice(list_filter(string_split(lower({text}), ' '), lambda t: t <> ''), 1, 128),"
        " lambda t: (('0x' || substr(md5(t), 1, 8))::UBIGINT % 64)::BIGINT)"
    )
    blank = rf"({text} IS NULL OR regexp_full_match({text}, '[\s\p{{Z}}\x{{85}}\x{{0B}}]*'))"
    return (
        f"(CASE WHEN {blank} THEN list_transform(range(64), lambda b: 0.0::FLOAT) "
        f"ELSE list_transform(range(64), lambda b: len(list_filter({buckets}, lambda x: x = b))::FLOAT) END)"
    )


def cosine_sql(a: str, b: str) -> str:
    """Cosine of two count vectors, 0 when either is all zeros."""
    dot = f"list_sum(list_transform(range(1, 65), lambda i: {a}[i]::DOUBLE * {b}[i]::DOUBLE))"
    na = f"sqrt(list_sum(list_transform({a}, lambda x: x::DOUBLE * x::DOUBLE)))"
    nb = f"sqrt(list_sum(list_transform({b}, lambda x: x::DOUBLE * x::DOUBLE)))"
    return f"(CASE WHEN {na} = 0 OR {nb} = 0 THEN 0.0 ELSE {dot} / ({na} * {nb}) END)"


QUALIFIED_RESUMES_SQL = """
SELECT resume_id, job_position_name, matched_score FROM resumes WHERE matched_score > 0.85
"""

_TITLE_WORDS = "SELECT id, title, unnest(list_distinct(string_split(title, ' '))) AS word FROM postings"
_POSITION_WORDS = f"""
SELECT resume_id, unnest(list_distinct(string_split(job_position_name, ' '))) AS word
FROM ({QUALIFIED_RESUMES_SQL})
"""

TITLE_OVERLAP_PAIRS_SQL = f"""
SELECT t.id, p.resume_id, list_sort(list(t.word)) AS shared_words
FROM ({_TITLE_WORDS}) t JOIN ({_POSITION_WORDS}) p ON t.word = p.word
GROUP BY t.id, p.resume_id
"""

RELEVANT_POSTINGS_SQL = f"""
SELECT * FROM postings WHERE id IN (SELECT t.id FROM ({_TITLE_WORDS}) t JOIN ({_POSITION_WORDS}) p ON t.word = p.word)
"""

MATCH_FUNNEL_SQL = f"""
SELECT (SELECT count(*) FROM ({QUALIFIED_RESUMES_SQL}))::BIGINT AS qualified_resumes,
       (SELECT count(*) FROM ({TITLE_OVERLAP_PAIRS_SQL}))::BIGINT AS overlapping_pairs,
       (SELECT count(*) FROM ({RELEVANT_POSTINGS_SQL}))::BIGINT AS pooled_postings
"""

PREPARE_CANDIDATES_SQL = """
SELECT resume_id AS candidate_id,
       lower(coalesce(job_position_name, 'Unknown Position')) AS job_position_name,
       career_objective,
       coalesce(array_to_string(list_filter(skills, lambda s: s IS NOT NULL), ' '), '') AS skills_text,
       responsibilities_1
FROM resumes WHERE matched_score > 0.85
"""

EMBED_POSTINGS_SQL = f"SELECT id, {encoder_sql('description')} AS description_vec FROM postings"

EMBED_CANDIDATES_SQL = f"""
SELECT candidate_id, {encoder_sql('career_objective')} AS objective_vec,
       {encoder_sql('skills_text')} AS skills_vec,
       {encoder_sql('responsibilities_1')} AS responsibilities_vec
FROM ({PREPARE_CANDIDATES_SQL})
"""

EMBED_LONG_TEXTS_SQL = f"SELECT doc_id, {encoder_sql('text')} AS vec FROM documents"

PAIR_MATCH_SCORES_SQL = f"""
WITH c AS ({EMBED_CANDIDATES_SQL}),
pool AS (SELECT id, {encoder_sql('description')} AS d FROM ({RELEVANT_POSTINGS_SQL})),
pairs AS (
    SELECT c.candidate_id, pool.id,
           {cosine_sql('pool.d', 'c.objective_vec')} AS description_match,
           {cosine_sql('pool.d', 'c.skills_vec')} AS skills_match,
           {cosine_sql('c.responsibilities_vec', 'c.objective_vec')} AS responsibilities_match
    FROM c, pool
)
SELECT *, round(0.4 * description_match + 0.4 * skills_match + 0.2 * responsibilities_match, 6) AS match_score
FROM pairs
"""


def recommend_sql(postings: str = "postings", tie_order: str = "id ASC") -> str:
    """Ten best pooled postings per candidate, over the posting rows ``postings``.

    A posting row is pooled when its title shares a word with a qualifying position; ties
    in the rounded score follow ``tie_order``.
    """
    pool = f"""
        SELECT * FROM {postings} WHERE title IN (
            SELECT t.title FROM (SELECT title, unnest(list_distinct(string_split(title, ' '))) AS word
                                 FROM {postings}) t
            JOIN ({_POSITION_WORDS}) p ON t.word = p.word)"""
    return f"""
WITH c AS ({EMBED_CANDIDATES_SQL}),
pool AS (SELECT *, {encoder_sql('description')} AS d FROM ({pool})),
scored AS (
    SELECT c.candidate_id, pool.*,
           round(0.4 * {cosine_sql('pool.d', 'c.objective_vec')}
                 + 0.4 * {cosine_sql('pool.d', 'c.skills_vec')}
                 + 0.2 * {cosine_sql('c.responsibilities_vec', 'c.objective_vec')}, 6) AS match_score
    FROM c, pool
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY candidate_id ORDER BY match_score DESC, {tie_order}) AS rn
    FROM scored
)
SELECT candidate_id, id, coalesce(lower(title), '') AS title, coalesce(company, '') AS company, match_score
FROM ranked WHERE rn <= 10
"""


RECOMMEND_SQL = recommend_sql()

RECOMMEND_CAPPED_SQL = recommend_sql("(SELECT * FROM postings ORDER BY id LIMIT 1000)")

NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
    SELECT vec_id, embedding AS e,
           embedding IS NOT NULL AND len(embedding) > 0
           AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))
           AND list_bool_or(list_transform(embedding, lambda x: x <> 0)) AS ok
    FROM embeddings
),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id,
           CASE WHEN a.ok AND b.ok AND len(a.e) = len(b.e) THEN
               list_sum(list_transform(range(1, len(a.e) + 1), lambda i: a.e[i]::DOUBLE * b.e[i]::DOUBLE))
               / (sqrt(list_sum(list_transform(a.e, lambda x: x::DOUBLE * x::DOUBLE)))
                  * sqrt(list_sum(list_transform(b.e, lambda x: x::DOUBLE * x::DOUBLE))))
           ELSE 0.0 END AS cosine
    FROM v a JOIN v b ON a.vec_id <> b.vec_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, neighbor_id ASC)::INTEGER AS rank
    FROM pairs
)
SELECT vec_id, neighbor_id, cosine, rank FROM ranked WHERE rank <= 10
"""
