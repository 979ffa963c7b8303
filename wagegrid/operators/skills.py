"""Demand and pay for skills, found in lists of skills and in the text of postings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.operators.stats import running_counts
from wagegrid.operators.titles import words_of
from wagegrid.session import shared_dir

SALARY = "normalized_salary"
LEAD_IN = r"(?i)^\s*This position requires the following skills:"
# Tasks hold this many skills at once; more are looked for in several passes over the texts.
SKILLS_AT_ONCE = 500_000


def listed_skills(skills_desc: str) -> Column:
    """The distinct skills of a comma list, as lower-case words joined by single spaces."""
    pieces = F.split(F.regexp_replace(skills_desc, LEAD_IN, ""), ",")
    phrases = F.transform(pieces, lambda x: F.array_join(words_of(x), " "))
    return F.coalesce(F.array_distinct(F.filter(phrases, lambda x: x != "")), F.array().cast("array<string>"))


def mentioned_skills(text: Column, skills: DataFrame) -> Column:
    """Which of the skills a text holds as consecutive whole words, each once. The text's words must be joined
    by single spaces, as those of skills are. Every task holds all of ``skills``."""
    names = skills.sparkSession.sparkContext.broadcast([r["skill"] for r in skills.toLocalIterator()])

    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, lengths = set(names.value), defaultdict(set)
        for skill in known:
            lengths[skill.split(" ", 1)[0]].add(skill.count(" ") + 1)

        def held(text: str) -> list[str]:
            words = text.split(" ")
            runs = {" ".join(words[i:i + n]) for i, word in enumerate(words) if word in lengths for n in lengths[word]}
            return [*runs & known]

        for batch in texts:
            yield batch.map(held)

    return F.pandas_udf(find, "array<string>")(text)


def phrase_counts(rows: DataFrame, skills: DataFrame, part: int, parts: int) -> DataFrame:
    """skill, salary, __n, listed and mentioned for one of so many parts of the skills. ``rows`` has listed,
    text and the salary."""
    def in_part(skill: Column) -> Column:
        return F.pmod(F.xxhash64(skill), F.lit(parts)) == part

    mentioned = mentioned_skills(F.col("text"), skills.where(in_part(F.col("skill"))))
    found = rows.select(F.filter("listed", in_part).alias("listed"), SALARY, mentioned.alias("found"))
    phrases = F.concat(
        F.transform("listed", lambda s: F.struct(
            s.alias("skill"), F.lit(1).alias("listed"), F.array_contains("found", s).cast("int").alias("mentioned"))),
        F.transform(F.array_except("found", "listed"), lambda s: F.struct(
            s.alias("skill"), F.lit(0).alias("listed"), F.lit(1).alias("mentioned"))))
    return found.select(F.explode(phrases).alias("p"), SALARY).select("p.*", SALARY).groupBy("skill", SALARY).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("listed").alias("listed"), F.sum("mentioned").alias("mentioned")).checkpoint()


def skill_demand(postings: DataFrame) -> DataFrame:
    """skill, listed, mentioned, postings and median_salary of every skill that any posting lists.

    ``listed`` counts postings that list the skill, ``mentioned`` those whose title or description holds
    it as consecutive whole words, ``postings`` those that do either; their salaries give the median.
    Texts are read word by word, and only the skills found in them go on, so work grows with the text and
    not with the number of skills.
    """
    shared_dir(postings.sparkSession)
    title, description = (F.coalesce(words_of(c), F.array().cast("array<string>")) for c in ("title", "description"))
    # The line end is no part of any word, so that no skill reaches from the title into the description.
    text = F.array_join(F.concat(title, F.array(F.lit("\n")), description), " ")
    rows = postings.select(listed_skills("skills_desc").alias("listed"), SALARY, text.alias("text"))
    skills = rows.select(F.explode("listed").alias("skill")).distinct().checkpoint()
    parts = max(1, -(-skills.count() // SKILLS_AT_ONCE))
    counts = reduce(DataFrame.unionByName, (phrase_counts(rows, skills, part, parts) for part in range(parts)))
    ranked = running_counts(counts.where(F.col(SALARY).isNotNull()).select("skill", SALARY, "__n"), ["skill"], SALARY)
    medians = ranked.where(2 * F.col("__cum") >= F.col("__total")).groupBy("skill").agg(F.min(SALARY).alias("median_salary"))
    totals = counts.groupBy("skill").agg(
        F.sum("listed").alias("listed"), F.sum("mentioned").alias("mentioned"), F.sum("__n").alias("postings"))
    return totals.join(medians, "skill", "left").select("skill", "listed", "mentioned", "postings", "median_salary")
