"""Quality rules for documents: fixed limits, then robust multivariate outliers.

A document is described by a vector of transformed statistics. For each language and source the
centre and scatter of the vectors are estimated on the three quarters of documents that give the
smallest scatter (the minimum covariance determinant), so that junk does not widen what counts
as usual. Documents too far from the centre, by Mahalanobis distance, are rejected. Small groups
have a centre of their own too, but take their scatter from all documents of their language or, if
these are few as well, from all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.llm.storage import small_enough, written
from wagegrid.llm.text import words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The vector, each entry with the least spread that counts as a deviation of one: in most groups
# nearly all clean documents have no symbols and no repeats at all.
VECTOR = {
    "log(word_chars / n_words)": 0.05,
    "n_symbols / word_chars": 0.01,
    "n_repeat_words / n_words": 0.08,
    "ln(1 + n_dup_lines)": 0.4,
}
USUAL_SHARE = 0.75
# Makes the scatter of the nearest 75% of normal vectors with 4 entries that of all of them.
CONSISTENCY = 1.49
# Squared distance; chi-squared with 4 degrees of freedom exceeds it once in 3.5 million.
MAX_DISTANCE = 36.0
STEPS = 3
# A group's own scatter counts by its documents, that of its language as much as this many, and so on
# from the language to all documents.
PRIOR_DOCUMENTS = 40


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three found at least twice in the text."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))).alias("h"), i.alias("i")))

    def places(ordered: Column) -> Column:
        """Starts of the windows whose neighbour in hash order is equal, in text order."""
        same = F.filter(ordered, lambda w, k: (
            w["h"] == F.get(ordered, k - 1)["h"]) | (w["h"] == F.get(ordered, k + 1)["h"]))
        return F.array_sort(F.transform(same, lambda w: w["i"]))

    def covered(starts: Column) -> Column:
        """Each window adds the words up to the next one's start, three at most."""
        steps = F.transform(starts, lambda i, k: F.least(
            F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, k + 1) - i, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    return F.when(F.size(words) > WINDOW_WORDS, once(windows, lambda w: once(
        F.array_sort(w), lambda o: once(places(o), covered)))).otherwise(0).cast("long")


def once(value: Column, use) -> Column:
    """Apply a function to a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds the STATISTICS to each document, in place of columns that have their names. ``docs``
    needs text; a null text has no words."""
    docs = docs.drop(*STATISTICS)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = text
    for symbol in SYMBOLS:
        without = F.replace(without, F.lit(symbol), F.lit(""))
    counted = docs.select(
        "*", (F.length(text) - F.length(without)).cast("long").alias("n_symbols"),
        once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        once(words_of(F.col("text")), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).alias("n_repeat_words"))).alias("_words"))
    return counted.select(*docs.columns, "_words.n_words", "_words.word_chars", "n_symbols",
                          "n_dup_lines", "_words.n_repeat_words")


def _with_factor(estimates: DataFrame, n: int) -> DataFrame:
    """Adds the Cholesky factor l00.. of the covariances c00.., entry by entry (each name is a column)."""
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"c{j}{i}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            estimates = estimates.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    return estimates


def _distance(n: int) -> Column:
    """Squared Mahalanobis distance of x0.. from the centre m0.., by the factor l00.. of its scatter."""
    solved: list[Column] = []
    for i in range(n):
        value = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            value = value - F.col(f"l{i}{k}") * solved[k]
        solved.append(value / F.col(f"l{i}{i}"))
    return sum((v * v for v in solved[1:]), solved[0] * solved[0])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Adds base_failed (fewer than 50 words, or over half of them in repeated windows) and kept
    to documents that have the STATISTICS, lang and source.

    Documents that fail the fixed limits are not kept and do not take part in the estimates.
    A null language or source is a value like any other. ``docs`` is read several times, so it
    should come from files.
    """
    docs = docs.drop("base_failed", "kept").withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))
    n = len(VECTOR)
    group = F.xxhash64("lang", F.isnull("lang"), "source", F.isnull("source"))
    language = F.xxhash64("lang", F.isnull("lang"))
    vectors = docs.filter(~F.col("base_failed")).select(
        group.alias("group"), language.alias("language"), *(F.expr(e).alias(f"x{i}") for i, e in enumerate(VECTOR)))
    # A part is a set of documents with a scatter of its own: a group, a language, or 0 for all.
    groups = written(vectors.groupBy("group", "language").agg(
        F.count("*").alias("n"), *(F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"g{i}") for i in range(n))), "quality-groups")
    # Vectors are taken from their group's median, so groups with different centres can be pooled.
    vectors = written(vectors.join(small_enough(groups.drop("language", "n")), "group").select(
        F.explode(F.array("group", "language", F.lit(0).cast("long"))).alias("part"),
        *((F.col(f"x{i}") - F.col(f"g{i}")).alias(f"x{i}") for i in range(n))), "quality-vectors")

    # The first centre and spread are medians and quartile ranges, entry by entry.
    quartiles = vectors.groupBy("part").agg(*(
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(n)))
    floors = [F.lit(f * f) for f in VECTOR.values()]
    estimate = written(_with_factor(quartiles.select(
        "part", *(F.get(f"q{i}", F.lit(1)).alias(f"m{i}") for i in range(n)),
        *((F.pow((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.35, 2) + floors[i]
           if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(n) for j in range(i, n)),
    ), n), "quality-estimate")
    for _ in range(STEPS):
        placed = vectors.join(small_enough(estimate), "part").select(
            "part", *(f"x{i}" for i in range(n)), _distance(n).alias("d"))
        limits = written(placed.groupBy("part").agg(
            F.percentile_approx("d", USUAL_SHARE, 1000).alias("limit")), "quality-limits")
        usual = placed.join(small_enough(limits), "part").filter("d <= limit")
        estimate = written(_with_factor(usual.groupBy("part").agg(
            *(F.avg(f"x{i}").alias(f"m{i}") for i in range(n)),
            *((F.covar_pop(f"x{i}", f"x{j}") * CONSISTENCY + (floors[i] if i == j else 0.0)).alias(f"c{i}{j}")
              for i in range(n) for j in range(i, n))), n), "quality-estimate")

    # The smaller a group, the more it borrows of its language's scatter, and that of all others'.
    sizes = groups.groupBy("language").agg(F.sum("n").alias("n_language"))
    own, its, general = (estimate.select(*(F.col(c).alias(f"{side}_{c}") for c in estimate.columns)) for side in "abc")
    together = groups.join(sizes, "language").join(own, F.col("group") == F.col("a_part")).join(
        its, F.col("language") == F.col("b_part")).join(general, F.col("c_part") == 0)
    share, language_share = (F.col(c) / (F.col(c) + PRIOR_DOCUMENTS) for c in ("n", "n_language"))

    def mixed(c: str) -> Column:
        of_language = language_share * F.col(f"b_{c}") + (1 - language_share) * F.col(f"c_{c}")
        return share * F.col(f"a_{c}") + (1 - share) * of_language

    # Vectors with no group are those of documents that failed already.
    known = small_enough(written(_with_factor(together.select(
        "group", *((F.col(f"g{i}") + share * F.col(f"a_m{i}")).alias(f"m{i}") for i in range(n)),
        *(mixed(f"c{i}{j}").alias(f"c{i}{j}") for i in range(n) for j in range(i, n))), n), "quality-groups"))
    judged = docs.withColumn("_group", group).alias("d").join(known.alias("g"), F.expr("d._group = g.group"), "left").select(
        "d.*", *(F.when(~F.col("base_failed"), F.expr(e)).alias(f"x{i}") for i, e in enumerate(VECTOR)),
        *(f"g.{c}" for c in known.columns if c != "group"))
    return judged.select(*docs.columns, F.coalesce(
        ~F.col("base_failed") & (_distance(n) <= MAX_DISTANCE), F.lit(False)).alias("kept"))
