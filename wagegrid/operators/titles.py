"""Families of job titles that are worded differently.

Titles are compared as sets of words, in which rare words weigh more: 'Senior Welder II' and 'Welder'
share what counts. Every title follows the most similar one among those more common than itself, if
there is any similar enough, and so on up to a title that follows none. That one names the family.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.operators.stats import global_row_number
from wagegrid.session import shared_dir

WORDS = r"[\p{L}\p{Nd}]+"
# Shared words must have at least this part of the weight of all words of the two titles.
MIN_SIMILARITY = 0.5


def words_of(text: str | Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORDS), 0)


def word_sets(titles: DataFrame) -> DataFrame:
    """key, label, n, total and words of each set of words: how often its titles occur, and its words
    with their weights, heaviest first. ``titles`` has title and n."""
    named = titles.select("title", "n", words_of("title").alias("words"))
    # A title without any word stands for itself.
    key = F.array_join(F.array_sort(F.array_distinct("words")), " ")
    named = named.withColumn("key", F.when(F.size("words") > 0, key).otherwise(F.col("title")))
    label = F.when(F.size("words") > 0, F.array_join("words", " ")).otherwise(F.col("title"))
    sets = named.groupBy("key").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", label.alias("label")))["label"].alias("label"),
        F.first(F.array_distinct("words")).alias("words"))
    words = sets.select("key", F.explode("words").alias("word"))
    n_sets = sets.count()
    weights = words.groupBy("word").agg(F.floor(1000 * F.log(1 + F.lit(n_sets) / F.count(F.lit(1)))).alias("weight"))
    weighted = words.join(weights, "word").groupBy("key").agg(
        F.sum("weight").alias("total"), F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("words"))
    return sets.drop("words").join(weighted, "key", "left")


def similar_heads(sets: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """key, head: the set that each one follows, for those that follow any.

    Two sets that are similar enough share one of the first words of both, of those before the rest
    weighs less than ``min_similarity`` of the whole. So only sets with such a word in common are
    compared; frequent words, which weigh least, are seldom among them.
    """
    def weight(words: Column) -> Column:
        return F.aggregate(words, F.lit(0).cast("long"), lambda total, x: total + x["weight"])

    first = F.filter("words", lambda x, i: weight(F.slice("words", i + 1, F.size("words"))) >= min_similarity * F.col("total"))
    prefixes = sets.select("key", "n", "total", "words", F.explode(F.transform(first, lambda x: x["word"])).alias("word"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    comes_first = (F.col("b.n") > F.col("a.n")) | ((F.col("b.n") == F.col("a.n")) & (F.col("b.key") < F.col("a.key")))
    sizes_fit = F.least("a.total", "b.total") >= min_similarity * F.greatest("a.total", "b.total")
    shared = weight(F.array_intersect("a.words", "b.words"))
    pairs = a.join(b, (F.col("a.word") == F.col("b.word")) & comes_first & sizes_fit).select(
        F.col("a.key").alias("key"), F.col("b.key").alias("head"), F.col("b.n").alias("n"),
        (shared / (F.col("a.total") + F.col("b.total") - shared)).alias("similarity"))
    return pairs.where(F.col("similarity") >= min_similarity).groupBy("key").agg(
        F.max(F.struct("similarity", "n", "head"))["head"].alias("head"))


def follow_to_end(heads: DataFrame) -> DataFrame:
    """key, head: where each chain of heads ends. The steps double each round, so long chains take few."""
    shared_dir(heads.sparkSession)
    heads = heads.checkpoint()
    while True:
        next_heads = heads.select(F.col("key").alias("head"), F.col("head").alias("next"))
        moved = heads.join(next_heads, "head", "left").select(
            "key", F.coalesce("next", "head").alias("head"), F.col("next").isNotNull().alias("moved")).checkpoint()
        heads = moved.select("key", "head")
        if moved.where("moved").isEmpty():
            return heads


def group_similar_titles(postings: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """title, postings, family, family_titles, family_postings and family_code for each distinct title.

    ``family`` is the wording of its most common title. Codes count from 1 for the family with most
    postings, so rare titles get the code of their family.
    """
    titles = postings.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    shared_dir(postings.sparkSession)
    sets = word_sets(titles).checkpoint()
    heads = follow_to_end(similar_heads(sets, min_similarity))
    families = sets.select("key", "label", "n").join(heads, "key", "left").withColumn("head", F.coalesce("head", "key"))
    names = families.where("key = head").select("head", F.col("label").alias("family"))
    key = F.when(F.size(words_of("title")) > 0, F.array_join(F.array_sort(F.array_distinct(words_of("title"))), " "))
    grouped = titles.withColumn("key", F.coalesce(key, "title")).join(families.select("key", "head"), "key")
    sizes = grouped.groupBy("head").agg(F.count(F.lit(1)).alias("family_titles"), F.sum("n").alias("family_postings"))
    coded = global_row_number(sizes.join(names, "head"), [F.desc("family_postings"), "head"], "family_code",
                              bucket_by="family_postings", descending=True)
    return grouped.join(coded, "head").select(
        "title", F.col("n").alias("postings"), "family", "family_titles", "family_postings", "family_code")
