"""Fill-in-middle against a plain reading with regular expressions, and exact round trips."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from wagegrid.llm import fill_middle

# Made up for the test: null, empty, blank, marked, very long and non-Latin texts.
TEXTS = [None, "", " ", "\t\n ", "word", " a b", "a  b\n", "ü日本 語😀 x \x1f y", "has <P> inside", "<M>",
         "long word " * 40_000, "x" * 5000 + " y", "<P", "P> S> <", "é" * 3000 + "\n" + "a b c " * 500]
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_a_plain_reading(spark):
    rows = [(i * len(TEXTS) + j, t, "extra") for i in range(12) for j, t in enumerate(TEXTS)]
    rows += [(None, "no id", "x"), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    found = fill_middle.fill_in_middle(docs)
    found = found.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(
        str((d, *expected(d, t), t or "")) for d, t, _ in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [t for t in TEXTS if t])
def test_every_unit_is_found(text):
    tree, size, chars = fill_middle.UnitTree(text.encode()), 0, 0
    units = UNITS.findall(text)
    assert tree.n_units == len(units)
    wanted = [(0, 0)]
    for unit in units:
        size, chars = size + len(unit.encode()), chars + len(unit)
        wanted.append((size, chars))
    some = range(0, len(units) + 1, max(1, len(units) // 500))
    assert [tree.find(n) for n in some] == [wanted[n] for n in some]
