"""Judging web addresses by rules and by a tree of path templates learned from labelled pages.

Hand-written rules come first: a rule fits its host and all subdomains where
the path starts with the rule's, and the longest one wins.

All other addresses are judged by templates.  The paths of a host form a tree,
a level per segment.  Segments that are numbers or long codes are wildcards
from the start.  Then, level by level, the branches below a node are merged into
a wildcard unless the labels show that a branch differs from its siblings.  This
goes on as deep as the paths do; where too few good or bad pages are left below a
node for any branch to differ, all that follows is wildcards.  The share of bad pages in each template, smoothed towards that of its host and of
all pages, decides: a template with a share over the limit is blocked.

Null addresses, and those without ``://``, have an empty host and path and form
a template of their own; repeated rows are counted and judged each; an empty
table gives no rows; without labels everything is allowed; other columns of the
pages are kept by ``judge_addresses``, except those named like its results.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.session import checkpointed

# Standard errors by which a branch's share of bad pages must differ from its siblings'.
DIFFERENT = 4.0
# Labelled pages that a host's share, and all pages' share, count for in a template.
SMOOTHING = 10.0
BLOCKED_SHARE = 0.5

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct of rule and verdict, null where none fits."""
    cases = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                    F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, name, start in sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))]
    return F.coalesce(*cases)


def _segments(path: Column) -> Column:
    """All segments of the path, with wildcards for numbers and long codes."""
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    return F.transform(parts, lambda part: F.when(
        part.rlike(r"^[0-9]+(\.\w{1,5})?$|^[0-9a-fA-F-]{16,}$|[0-9]{5,}"), "*").otherwise(part))


def path_templates(urls: DataFrame) -> DataFrame:
    """The template tree of addresses with ``host``, ``segments`` and ``bad`` (1, 0, or null if unlabelled).

    Returns, for each host and list of segments, the template it belongs to and that template's share
    of bad pages.
    """
    paths = checkpointed(urls.groupBy("host", "segments").agg(F.count("bad").alias("labelled"),
                                                             F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                         .withColumn("template", F.col("segments")), "templates")
    sums = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")]
    level, done, deeper = 0, [paths.filter(F.size("segments") == 0)], paths.filter(F.size("segments") > 0)
    while not deeper.isEmpty():
        level += 1
        node = ["host", "above", "branch"]
        placed = deeper.withColumn("above", F.slice("template", 1, level - 1)) \
            .withColumn("branch", F.get("template", F.lit(level - 1)))
        branches = placed.groupBy(*node).agg(*sums)
        together = branches.groupBy("host", "above").agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
        share = F.col("all_bad") / F.greatest("all_labelled", F.lit(1))
        spread = F.sqrt(F.greatest(F.col("labelled") * share * (1 - share), F.lit(1.0)))
        # A branch differs most if it has all bad pages and no good one, here and at all nodes below.
        alike = F.col("all_bad") * (1 - share) <= DIFFERENT
        merged = branches.join(together, ["host", "above"]).select(
            *node, alike.alias("alike"),
            F.when(~alike & (F.abs(F.col("bad") - F.col("labelled") * share) > DIFFERENT * spread), F.col("branch"))
            .otherwise("*").alias("merged"))
        rest = F.slice("template", F.lit(level + 1), F.size("template"))
        placed = checkpointed(placed.join(merged, node).withColumn("template", F.concat(
            "above", F.array("merged"), F.when(F.col("alike"), F.transform(rest, lambda _: F.lit("*"))).otherwise(rest)))
            .withColumn("ended", F.col("alike") | (F.size("template") == level)).drop("above", "branch", "merged", "alike"),
            "templates")
        done.append(placed.filter("ended").drop("ended"))
        deeper = placed.filter("NOT ended").drop("ended")
    paths = reduce(DataFrame.unionByName, done)
    hosts = paths.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("bad").alias("host_bad"))
    labelled, bad = paths.agg(F.sum("labelled"), F.sum("bad")).first()
    prior = (F.col("host_bad") + SMOOTHING * (bad / labelled if labelled else 0.0)) / (F.col("host_labelled") + SMOOTHING)
    shares = paths.groupBy("host", "template").agg(*sums).join(hosts, "host").select(
        "host", "template", ((F.col("bad") + SMOOTHING * prior) / (F.col("labelled") + SMOOTHING)).alias("bad_share"))
    return paths.select("host", "segments", "template").join(shares, ["host", "template"])


def judge_addresses(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    rules=RULES) -> DataFrame:
    """Every page with its host, path, rule, template, share of bad pages and verdict.

    ``labelled`` has ids of pages and ``bad``, 1 or 0; a page without a row there is unlabelled.
    """
    url = pages[url_col]
    results = ("host", "path", "segments", "rule", "template", "bad_share", "verdict", "bad", "fit")
    named = pages.drop(*(c for c in results if c not in (id_col, url_col))).withColumns(
        {"host": host_of(url), "path": path_of(url)}).withColumn("segments", _segments(F.col("path")))
    known = labelled.groupBy(id_col).agg(F.max("bad").alias("bad"))
    templates = path_templates(named.select(id_col, "host", "segments").join(known, id_col, "left"))
    fit = fitting_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_share") > BLOCKED_SHARE, "block").otherwise("allow")
    return named.join(templates, ["host", "segments"]).withColumn("fit", fit).withColumns(
        {"rule": F.col("fit.rule"), "verdict": F.coalesce("fit.verdict", learned),
         "template": F.concat(F.lit("/"), F.array_join("template", "/"))}).drop("fit", "segments")


def page_verdicts(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every page, with the labels of the documents that the numbers in the addresses name."""
    documents = pages.select("page_id", F.regexp_extract(path_of(pages["url"]), r"([0-9]+)[^/]*/?$", 1)
                             .try_cast("long").alias("doc_id")).filter("doc_id IS NOT NULL")
    bad = labels.filter("toxic IS NOT NULL OR quality IS NOT NULL").select(
        "doc_id", F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0).alias("bad"))
    return judge_addresses(pages.select("page_id", "url"), documents.join(bad, "doc_id").select("page_id", "bad")) \
        .select("page_id", "host", "path", "rule", "verdict", "template", "bad_share")
