"""Filter pages by URL: explicit rules first, then a tree of path templates per host.

Within a host, paths are read segment by segment. Numbers are variable, and so are segments that
few other pages at the same place share; both become wildcards, which leaves a tree of templates.
What the pages hold labels them: those with little text, or mostly repeated text, are poor. Branches
whose share of poor pages does not differ significantly from their host's are merged. A template is
rejected when the share of poor pages among its labelled ones, smoothed towards a low prior, is
above one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagegrid.llm.quality import once
from wagegrid.llm.storage import join_repeated, remove_written, written
from wagegrid.llm.text import words_of

Rule = tuple[str, str, str]  # verdict, host, start of the path

# A segment is fixed if at least this share of the other pages at its place have it too.
FIXED_SHARE = 0.02
# What lies further down a path than this counts as one segment.
DEPTH = 8
MIN_WORDS = 50
PRIOR_POOR, PRIOR_PAGES = 0.1, 5.0
MERGE_BELOW = 2.0  # standard errors


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (in lower case) and path; both empty for a null url or one without '://'."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule for a page's host or a domain above it, and that rule's verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for its_verdict, its_host, its_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == its_host) | host.endswith("." + its_host)) & path.startswith(its_path)
        name = F.when(fits, its_host + its_path).otherwise(name)
        verdict = F.when(fits, its_verdict).otherwise(verdict)
    return name, verdict


def poor_content(html: Column) -> Column:
    """Whether a page shows fewer than MIN_WORDS words, or more repeated than new text. Null for a
    page that wasn't stored."""
    shown = F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>", "\n")

    def length(blocks: Column) -> Column:
        return F.length(F.array_join(blocks, ""))

    repeated = once(F.split(shown, r"\s*\n\s*"), lambda blocks: 2 * length(F.array_distinct(blocks)) < length(blocks))
    return F.when(html.isNotNull(), (F.size(words_of(shown)) < MIN_WORDS) | repeated)


def _with_templates(shapes: DataFrame) -> DataFrame:
    """Adds each path's template, walking down all hosts' trees one level at a time. ``shapes`` has one
    row for all paths of a host that differ in numbers only, and how many pages have them (n)."""
    shapes = written(shapes.withColumns({"segments": F.split("shape", "/", DEPTH + 1), "template": F.lit("")}), "tree")
    deepest = shapes.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(1, deepest):
        above, shapes = shapes, shapes.withColumn("segment", F.get("segments", F.lit(level)))
        branches = written(shapes.filter("segment IS NOT NULL").groupBy("host", "template", "segment").agg(
            F.sum("n").alias("n")), "branches")
        places = branches.groupBy("host", "template").agg(F.sum("n").alias("pages"))
        # A page does not count as its own company: what occurs once is never fixed.
        shared = F.try_divide(F.col("n") - 1, F.col("pages") - 1)
        fixed = branches.join(places, ["host", "template"]).filter(shared >= FIXED_SHARE).select(
            "host", "template", "segment", F.col("segment").alias("fixed"))
        step = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("fixed", F.lit("*"))))
        shapes = written(shapes.join(fixed, ["host", "template", "segment"], "left").withColumn(
            "template", F.concat("template", step)).drop("fixed", "segment"), "tree")
        remove_written(branches)
        remove_written(above)
    return shapes.drop("segments")


def template_verdicts(shapes: DataFrame) -> DataFrame:
    """Adds template and judged (allow or block) to a table of host, shape, n, labelled and poor pages."""
    shapes = _with_templates(shapes)
    counts = [F.sum("labelled").alias("labelled"), F.sum("poor").alias("poor")]
    branches = shapes.groupBy("host", "template").agg(*counts)
    hosts = branches.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("poor").alias("host_poor"))
    usual = F.try_divide("host_poor", "host_labelled")
    error = F.sqrt(usual * (1 - usual) / F.col("labelled"))
    # Branches without labels are judged like their host.
    alike = (F.col("labelled") == 0) | (F.abs(F.try_divide("poor", "labelled") - usual) <= MERGE_BELOW * error)
    merged = branches.join(hosts, "host").withColumn("branch", F.when(alike, "").otherwise(F.col("template")))
    pooled = merged.groupBy("host", "branch").agg(*counts)
    share = (F.col("poor") + PRIOR_POOR * PRIOR_PAGES) / (F.col("labelled") + PRIOR_PAGES)
    judged = merged.select("host", "template", "branch").join(pooled, ["host", "branch"]).select(
        "host", "template", F.when(share > 0.5, "block").otherwise("allow").alias("judged"))
    return shapes.join(judged, ["host", "template"])


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per page: host, path, rule (null if none fits), verdict (allow or block) and template.

    ``pages`` needs page_id, url and html. A null url, or one without '://', has an empty host and path
    and is judged like other pages without a host. A page whose html is null has no label. Repeated
    rows each give a row.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), poor_content(F.col("html")).alias("is_poor"))
    shape = F.regexp_replace("path", "[0-9]+", "#")
    pages = written(parts.withColumn("shape", shape).withColumn("place", F.struct("host", "shape")), "pages")
    shapes = pages.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("is_poor").alias("labelled"), F.count_if("is_poor").alias("poor"))
    judged = written(template_verdicts(shapes).select(F.struct("host", "shape").alias("place"), "n", "template", "judged"), "templates")
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    return join_repeated(pages, judged, "place").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(ruled, "judged").alias("verdict"), "template")
