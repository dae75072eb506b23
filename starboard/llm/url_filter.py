"""Allow or block web pages by their URLs: by rules, and by templates learnt from what the rules decide.

The paths of a host form a tree of segments.  Segments that few pages share are
wildcards, so ``/news/123`` and ``/news/456`` have the template ``/news/*``.
Pages with a verdict, from a rule or a label, are evidence about their template:
sibling templates whose evidence does not differ significantly are merged, and
templates with mostly blocked evidence are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.llm.tables import written

#: (verdict, host, path): applies to the host and its subdomains, for paths that start with ``path``.
Rule = tuple[str, str, str]

#: Deeper segments count as one.
DEPTH = 3

#: A segment is a branch of its own if this many pages share it, and this share of the pages beside it.
MIN_PAGES, MIN_SHARE = 5, 0.05

#: Standard errors by which sibling templates must differ to stay apart.
DIFFERENCE = 2.0

#: The host's overall purity counts as much as this many pages; templates below the threshold are rejected.
SMOOTHING, MIN_PURITY = 10, 0.3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case, and the path of a URL; both empty if it is NULL or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or NULL; of equally long ones, the one with the longer host."""
    def fits(on: str, start: str) -> Column:
        return ((host == on) | F.endswith(host, F.lit(f".{on}"))) & F.startswith(path, F.lit(start))

    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1])))
    found = [F.when(fits(on, start), F.struct(F.lit(on + start).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, on, start in longest_first]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` to rows with ``host`` and ``path``: the path with rare segments as wildcards."""
    parts = F.filter(F.split("path", "/"), lambda part: part != "")
    urls = urls.select("*", F.concat(F.slice(parts, 1, DEPTH - 1), F.when(
        F.size(parts) >= DEPTH, F.array(F.array_join(F.slice(parts, DEPTH, 1 << 30), "/"))).otherwise(F.array())).alias("parts"),
        F.lit("").alias("template"))
    node = ["host", "template"]
    for level in range(DEPTH):
        urls = written(urls.withColumn("part", F.get("parts", F.lit(level))), "url-paths")
        pages = urls.where(F.col("part").isNotNull()).groupBy(*node, "part").agg(F.count("*").alias("pages"))
        beside = pages.groupBy(*node).agg(F.sum("pages").alias("beside"))
        branches = (pages.where(F.col("pages") >= MIN_PAGES).join(beside, node)
                    .where(F.col("pages") >= MIN_SHARE * F.col("beside")).select(*node, "part", F.lit(True).alias("branch")))
        step = F.when(F.col("part").isNull(), "").when(F.col("branch"), F.concat(F.lit("/"), "part")).otherwise("/*")
        urls = urls.join(branches, [*node, "part"], "left").withColumn("template", F.concat("template", step)).drop(
            "part", "branch")
    return urls.drop("parts")


def rejected_templates(urls: DataFrame) -> DataFrame:
    """``host, template, purity`` of templates whose pages are mostly blocked, as far as is known.

    ``allowed`` is the known verdict of a page, or NULL.  Purity is the share of
    allowed pages among the known ones of a template and those merged with it,
    smoothed towards the share of the host's pages that are not known to be blocked.
    So a template without evidence is rejected only on a host that is mostly blocked.
    """
    templates = urls.groupBy("host", "template").agg(
        F.count("*").alias("pages"), F.count_if("allowed").alias("good"), F.count("allowed").alias("known"))
    templates = templates.withColumn("parent", F.regexp_extract("template", "^(.*)/", 1))
    # a node of the tree has few branches, so these windows are small
    siblings = Window.partitionBy("host", "parent", F.col("known") > 0).orderBy(F.try_divide("good", "known"), "template")
    good, known = F.col("good"), F.col("known")
    good_before, known_before = F.lag("good").over(siblings), F.lag("known").over(siblings)
    pooled = F.try_divide(good + good_before, known + known_before)
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), known) + F.try_divide(F.lit(1), known_before)))
    step = F.try_divide(good, known) - F.try_divide(good_before, known_before)
    merged = (templates.withColumn("differs", F.coalesce((step > DIFFERENCE * error).cast("int"), F.lit(0)))
              .withColumn("group", F.sum("differs").over(siblings)))
    group = Window.partitionBy("host", "parent", F.col("known") > 0, "group")
    host = Window.partitionBy("host")
    clean = 1 - F.sum(known - good).over(host) / F.sum("pages").over(host)
    purity = (F.sum("good").over(group) + SMOOTHING * clean) / (F.sum("known").over(group) + SMOOTHING)
    return merged.select("host", "template", purity.alias("purity")).where(F.col("purity") < MIN_PURITY)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], label: str | None = None) -> DataFrame:
    """``page_id, url, host, path, rule, verdict, template, purity``: allow or block every page.

    The longest of the ``rules`` that fits a page decides; ``rule`` is its host and
    path.  Other pages are blocked if their template is rejected, whose ``purity`` is
    then given, and allowed else.  ``label`` may name a boolean column of pages known
    to be good or bad, NULL if unknown, as further evidence.

    One row per input row.  URLs that are NULL or have no ``://`` have an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    known = F.lit(None).cast("boolean") if label is None else F.col(label)
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"), known.alias("label"))
    urls = urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.coalesce(F.col("match.verdict") == "allow", F.col("label"))
    urls = written(with_templates(urls.withColumn("allowed", allowed)), "url-templates")
    judged = urls.join(rejected_templates(urls), ["host", "template"], "left")
    verdict = F.coalesce("match.verdict", F.when(F.col("purity").isNotNull(), "block").otherwise("allow"))
    return judged.select("page_id", "url", "host", "path", F.col("match.rule").alias("rule"), verdict.alias("verdict"),
                         "template", "purity")
