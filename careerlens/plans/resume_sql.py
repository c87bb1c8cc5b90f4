"""Reference SQL (DuckDB dialect) stating what each résumé report returns.

The tests run these over the same Parquet tables, registered as views under their table
names, and compare the rows with the Spark jobs.
"""

_TOP_N = """
WITH counted AS (
    SELECT label, count(*)::BIGINT AS count FROM ({labels}) GROUP BY label
    ORDER BY count DESC, label ASC NULLS FIRST LIMIT 5
)
SELECT label, count FROM counted WHERE label IS NOT NULL
"""

SKILL_LABELS_SQL = "SELECT unnest(skills) AS label FROM resumes"

TOP_SKILLS_SQL = _TOP_N.format(labels=SKILL_LABELS_SQL)

TOP_LANGUAGES_SQL = _TOP_N.format(
    labels="SELECT e.languages AS label FROM (SELECT unnest(languages) AS e FROM resumes)")

TOP_MAJORS_SQL = _TOP_N.format(
    labels="SELECT e.major_field_of_studies AS label FROM (SELECT unnest(education) AS e FROM resumes)")

TOP_DEGREES_SQL = _TOP_N.format(
    labels="SELECT e.degree_names AS label FROM (SELECT unnest(education) AS e FROM resumes)")

SKILL_COUNTS_SQL = f"""
SELECT label AS skill, count(*)::BIGINT AS count FROM ({SKILL_LABELS_SQL}) GROUP BY label
"""

ENGLISH_PROFICIENCY_SQL = """
SELECT e.proficiency_levels AS label, count(*)::BIGINT AS count
FROM (SELECT unnest(languages) AS e FROM resumes)
WHERE e.languages = 'English' AND e.proficiency_levels IS NOT NULL
GROUP BY 1
"""

AVG_SCORE_BY_EDUCATION_COUNT_SQL = """
SELECT len(education)::INTEGER AS education_count, avg(matched_score) AS avg_score
FROM resumes GROUP BY 1
"""

EXPERIENCE_ENTRIES_SQL = """
SELECT resume_id, (i - 1)::INTEGER AS entry_index,
       experience[i].professional_company_names AS professional_company_names,
       experience[i].company_urls AS company_urls,
       experience[i].start_dates AS start_dates,
       experience[i].end_dates AS end_dates,
       experience[i].related_skils_in_job AS related_skils_in_job,
       experience[i].positions AS positions,
       experience[i].locations AS locations,
       experience[i].responsibilities AS responsibilities
FROM (SELECT resume_id, experience, unnest(range(1, len(experience) + 1)) AS i FROM resumes)
"""

RESUME_REPORT_SQL = f"""
SELECT 'top_skills' AS report, label, count FROM ({TOP_SKILLS_SQL})
UNION ALL SELECT 'top_languages', label, count FROM ({TOP_LANGUAGES_SQL})
UNION ALL SELECT 'english_proficiency', label, count FROM ({ENGLISH_PROFICIENCY_SQL})
UNION ALL SELECT 'top_majors', label, count FROM ({TOP_MAJORS_SQL})
UNION ALL SELECT 'top_degrees', label, count FROM ({TOP_DEGREES_SQL})
"""
