"""What employers pay and ask for: salaries by title word, and skills wanted against skills held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_AMOUNT = r"\$((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?)(k?)"
_SALARY = rf"^{_AMOUNT}(?:-{_AMOUNT})?(?:(?:per|an)(hour)|(?:per|a)year)?\z"


def _words(text: Column) -> Column:
    """The distinct lower-cased parts of ``text`` between white space; null gives null."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"(?U)\s+", -1)), "")


def read_salary(text: Column) -> tuple[Column, Column]:
    """``(pay, period)`` of a salary text such as ``$40k - $60k`` or ``$21.50 an hour``, else nulls.

    A range counts as its mean; ``period`` is ``hour`` or, also where none is named, ``year``.
    """
    plain = F.lower(F.regexp_replace(text, r"(?U)\s+", ""))
    part = lambda group: F.regexp_extract(plain, _SALARY, group)

    def amount(number: int) -> Column:
        value = F.regexp_replace(part(number), ",", "").try_cast("double")
        return F.when(part(number + 1) == "k", value * 1000).otherwise(value)

    fits = plain.rlike(_SALARY)
    pay = F.when(part(3) == "", amount(1)).otherwise((amount(1) + amount(3)) / 2)
    return F.when(fits, pay), F.when(fits, F.when(part(5) == "hour", "hour").otherwise("year"))


def pay_by_title_word(jobs: DataFrame) -> DataFrame:
    """Rows (word, period, jobs, median_pay) over jobs (title, salary) whose salary can be read.

    A word counts once per job.  Equal pay is counted before the median is taken, so a common word
    costs one entry for each amount and not for each job.
    """
    pay, period = read_salary(F.col("salary"))
    paid = jobs.select("title", pay.alias("pay"), period.alias("period")).filter(F.col("pay").isNotNull())
    counted = paid.select(F.explode(_words(F.col("title"))).alias("word"), "period", "pay").groupBy(
        "word", "period", "pay").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("word", "period").agg(
        F.sum("n").alias("jobs"), F.percentile("pay", F.lit(0.5), F.col("n")).alias("median_pay"))


def normal_skill(text: Column) -> Column:
    """``text`` lower-cased, without outer and with single inner white space."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _skill_set(texts: Column) -> Column:
    named = F.filter(F.transform(texts, normal_skill), lambda skill: skill.isNotNull() & (skill != ""))
    return F.coalesce(F.array_distinct(named), F.array().cast("array<string>"))


def skill_supply(resumes: DataFrame) -> DataFrame:
    """Rows (skill, held, required, missing): résumés that hold, require, and require but lack a skill."""
    sets = resumes.select(_skill_set(F.col("skills")).alias("held"),
                          _skill_set(F.split("skills_required", "\n", -1)).alias("required"))
    each = sets.select("held", "required", F.explode(F.array_union("held", "required")).alias("skill"))
    holds, requires = F.array_contains("held", F.col("skill")), F.array_contains("required", F.col("skill"))
    return each.groupBy("skill").agg(
        F.count_if(holds).alias("held"), F.count_if(requires).alias("required"),
        F.count_if(requires & ~holds).alias("missing"))


def _word_runs(words: Column, size: int) -> Column:
    """All runs of ``size`` neighbouring words, joined by spaces; null for shorter texts."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.when(F.size(words) >= size, F.transform(starts, lambda at: F.concat_ws(" ", F.slice(words, at, size))))


def skill_gaps(resumes: DataFrame, job_skills: DataFrame) -> DataFrame:
    """:func:`skill_supply` with ``openings``: the rows of ``job_skills`` (skills) that name the skill.

    A text names a skill that stands in it as whole words.  Texts are cut into all runs of as many
    words as some skill has, which are counted before they meet the skills.
    """
    supply = skill_supply(resumes)
    # One number for each length that skills have, however many skills there are.
    sizes = supply.agg(F.sort_array(F.collect_set(F.size(F.split("skill", " "))))).first()[0]
    words = F.split(normal_skill(F.col("skills")), " ")
    jobs = job_skills.filter(F.col("skills").isNotNull()).select(words.alias("words"))
    runs = [_word_runs(F.col("words"), size) for size in sizes]
    named = F.array_distinct(F.flatten(F.array_compact(F.array(*runs)))) if runs else F.array().cast("array<string>")
    openings = jobs.select(F.explode(named).alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("openings"))
    return supply.join(openings, "skill", "left").select(
        "skill", F.coalesce("openings", F.lit(0)).cast("long").alias("openings"), "held", "required", "missing")
