"""Title families, skills and weekly profiles against plain Python over all rows."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir, duck_for
from tests.support import assert_same_rows
from wagegrid.operators import skills, summaries, titles
from wagegrid.plans import market_reports as market

words = re.compile(r"[^\W_]+").findall


def families(counts):
    """title -> wording of its family's head, comparing every pair of titles."""
    sets = defaultdict(list)
    for title, n in counts.items():
        sets[" ".join(sorted(set(words(title.lower())))) or title].append((n, " ".join(words(title.lower())) or title))
    size = {k: sum(n for n, _ in v) for k, v in sets.items()}
    parts = {k: set(words(k)) for k in sets}
    df = Counter(w for p in parts.values() for w in p)
    weight = {w: math.floor(1000 * math.log(1 + len(sets) / n)) for w, n in df.items()}
    head = {}
    for a in sets:
        best = None
        for b in sets:
            if (size[b], a) > (size[a], b):
                both, one = (sum(weight[w] for w in x) for x in (parts[a] & parts[b], parts[a] | parts[b]))
                if one and both / one >= 0.5:
                    best = max(best or (0,), (both / one, size[b], b))
        head[a] = best and best[2]

    def end(key):
        return end(head[key]) if head[key] else key

    return {t: max(sets[end(" ".join(sorted(set(words(t.lower())))) or t)])[1] for t in counts}


def test_titles_meet_their_families(spark):
    random.seed(2)
    jobs = ["welder", "sales manager", "store manager", "software engineer", "registered nurse", "cook", "attorney"]
    names = [" ".join(filter(None, (random.choice(["", "", "Senior", "Lead", "Night"]), random.choice(jobs).title(),
                                    random.choice(["", "", "II", "- Tax", "(Retail)"])))) for _ in range(600)]
    names += ["Engineer, Software", "SOFTWARE  ENGINEER", "***", "", "Zoo Keeper", "É lan", "cook cook"] + ["Welder"] * 30
    rows = spark.createDataFrame([(t, "x") for t in [*names, None]], "title string, family string")
    found = titles.group_similar_titles(rows).collect()
    counts = Counter(names)
    assert {r["title"]: r["postings"] for r in found} == counts
    assert {r["title"]: r["family"] for r in found} == families(counts)
    family = {r["title"]: r["family"] for r in found}
    assert family["Engineer, Software"] == family["SOFTWARE  ENGINEER"] == "software engineer"
    assert family["Zoo Keeper"] == "zoo keeper" and family["***"] == "***"
    assert len({r["family_code"] for r in found}) == len({r["family"] for r in found})
    assert titles.group_similar_titles(rows.limit(0)).count() == 0


def skill_demand(rows):
    def text(value):
        return " ".join(words((value or "").lower()))

    found, per_row = defaultdict(list), []
    for title, description, listed, salary in rows:
        pieces = re.sub(r"(?i)^\s*This position requires the following skills:", "", listed or "").split(",")
        per_row.append(({text(p) for p in pieces} - {""}, [f" {text(t)} " for t in (title, description)], salary))
    for skill in set().union(*(r[0] for r in per_row)):
        for listed, texts, salary in per_row:
            mentioned = any(f" {skill} " in t for t in texts)
            if skill in listed or mentioned:
                found[skill].append((skill in listed, mentioned, salary))
    for skill, hits in found.items():
        pay = sorted(s for *_, s in hits if s is not None)
        yield (skill, sum(h[0] for h in hits), sum(h[1] for h in hits), len(hits), pay[(len(pay) - 1) // 2] if pay else None)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_skill_demand(spark, dataset):
    rows = duck_for(dataset).execute("SELECT title, description, skills_desc, normalized_salary FROM postings").fetchall()
    got = market.skill_demand(spark, data_dir(dataset))
    assert got.columns == ["skill", "listed", "mentioned", "postings", "median_salary"]
    assert_same_rows(got.collect(), [*skill_demand(rows)])


def test_skills_in_odd_texts(spark):
    # Made up for the test.
    rows = [("SQL!", "my-SQL and mysql; data\nentry", "Sql, a b c d e f g", 3.0), (None, None, None, 1.0), ("", "", " , ,", 1.0),
            ("entry", "Data", "this position requires the following skills: data entry,SQL,sql", None),
            ("a b c d e f g", "sql sql sql", None, 1.0), ("x" * 9000, "data entry " * 20_000, "", 2.0)]
    table = spark.createDataFrame(rows, "title string, description string, skills_desc string, normalized_salary double")
    assert_same_rows(skills.skill_demand(table).collect(), [*skill_demand(rows)])
    assert skills.skill_demand(table.limit(0)).count() == 0


def test_only_skills_leave_the_texts(spark, monkeypatch):
    names = spark.createDataFrame([("sql",), ("data entry",), ("entry level work",)], "skill string")
    texts = spark.createDataFrame([("mysql data entry level \n work sql sql data",), ("",)], "text string")
    found = texts.select(skills.mentioned_skills(texts["text"], names)).collect()
    assert sorted(sorted(r[0]) for r in found) == [[], ["data entry", "sql"]]
    # Several passes over the texts count the same as one.
    rows = [("SQL data", "Data entry", "sql, data entry,Excel", 5.0), ("Excel", "no data", None, 7.0), (None, None, "sql", None)]
    table = spark.createDataFrame(rows, "title string, description string, skills_desc string, normalized_salary double")
    monkeypatch.setattr(skills, "SKILLS_AT_ONCE", 1)
    assert_same_rows(skills.skill_demand(table).collect(), [*skill_demand(rows)])


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_rolling_week_profile(spark, dataset):
    rows = duck_for(dataset).execute("""
        SELECT DATE '1970-01-01' + CAST(floor(listed_time / 86400000) AS INTEGER), title, views, applies
        FROM postings WHERE isfinite(listed_time)""").fetchall()
    got = market.rolling_week_profile(spark, data_dir(dataset))
    assert got.columns == ["day", "postings", "n_titles", *(f"{c}_p{p}" for c in ("views", "applies") for p in (50, 90, 99))]
    found = {r["day"]: r for r in got.collect()}
    days = {getattr(r[0], "date", lambda d=r[0]: d)() for r in rows}
    assert set(found) == days
    for day, r in found.items():
        week = [x for x in rows if dt.timedelta(0) <= day - getattr(x[0], "date", lambda d=x[0]: d)() < dt.timedelta(7)]
        assert r["postings"] == len(week)
        n_titles = len({x[1] for x in week if x[1] is not None})
        assert abs(r["n_titles"] - n_titles) <= 0.05 * n_titles
        for place, column in ((2, "views"), (3, "applies")):
            values = [x[place] for x in week if x[place] is not None]
            for p in (50, 90, 99):
                v = r[f"{column}_p{p}"]
                if not values:
                    assert v is None
                    continue
                assert v in values
                assert sum(x <= v for x in values) >= (p / 100 - 0.01) * len(values)
                assert sum(x < v for x in values) <= (p / 100 + 0.01) * len(values)


def test_profile_of_nothing(spark):
    table = spark.createDataFrame([(86400000.0, "a", None, 1.0), (None, "b", 1.0, 1.0)],
                                  "listed_time double, title string, views double, applies double")
    assert [tuple(r)[1:5] for r in summaries.rolling_profile(summaries.daily_summaries(table)).collect()] == [(1, 1, None, None)]
    assert summaries.rolling_profile(summaries.daily_summaries(table.limit(0))).count() == 0
