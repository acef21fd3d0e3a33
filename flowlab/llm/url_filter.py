"""Allow or block web pages by their address.

Fixed rules on host and path decide first. For the rest, association rules learned from labelled
addresses decide: FP-growth mines combinations of address tokens that come with bad pages, and a
page that holds all tokens of a rule is blocked. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table

# Verdict by host and path; a rule holds for subdomains too, and the longest rule wins.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BAD = "label=bad"


def host(url: Column) -> Column:
    """Between the first ``://`` and the path, A-Z in lower case; empty without ``://`` or url."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def fixed_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest of ``rules`` that fits, else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*fits)


def address_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of an address: each host suffix, each host label, each path word; no numbers."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("site="), F.array_join(F.slice(labels, -i, i), ".")))
    words = F.transform(F.regexp_extract_all(path, F.lit("([A-Za-z][A-Za-z_-]*)"), F.lit(1)), lambda w: F.concat(F.lit("path="), F.lower(w)))
    parts = F.transform(F.flatten(F.transform(labels, lambda x: F.split(x, "-"))), lambda w: F.concat(F.lit("host="), w))
    return F.array_distinct(F.concat(F.when(host != "", suffixes).otherwise(F.array().cast("array<string>")), parts, words))


def mine_rules(labelled: DataFrame, support: float = 0.001, confidence: float = 0.8, least: int = 5) -> DataFrame:
    """``tokens``, ``confidence`` and ``support`` of rules that tell bad addresses.

    ``labelled`` has ``tokens`` and ``bad``. A rule needs ``confidence``, ``support`` among the
    labelled addresses and at least ``least`` of them. A rule that contains a shorter rule is
    dropped, as it never decides anything.
    """
    total = labelled.count()
    schema = "tokens array<string>, confidence double, support double"
    if not total:
        return labelled.sparkSession.createDataFrame([], schema)
    items = labelled.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(minSupport=max(support, least / total), minConfidence=confidence).fit(items)
    rules = model.associationRules.where(F.array_contains("consequent", BAD)).select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    # An inverted index by token finds, for each rule, the shorter rules inside it.
    short = rules.select(F.element_at("tokens", 1).alias("token"), F.col("tokens").alias("inner"))
    longer = rules.select("tokens", F.explode("tokens").alias("token"))
    inside = (F.size("inner") < F.size("tokens")) & (F.size(F.array_except("inner", "tokens")) == 0)
    covered = longer.join(short, "token").where(inside).select("tokens").distinct()
    return rules.join(covered, "tokens", "left_anti")


def judge_pages(pages: DataFrame, labelled: DataFrame, workspace: Workspace) -> DataFrame:
    """page_id, host, path, ``rule`` (the fixed rule, or null) and ``verdict`` of every row of ``pages``.

    ``labelled`` has ``url`` and ``bad``. Pages that no rule fits are allowed; so is a missing or
    malformed url. Without labels only the fixed rules count.
    """
    tokens = lambda url: address_tokens(host(F.col(url)), path(F.col(url)))
    rules = workspace.save(mine_rules(labelled.where("url is not null and bad is not null").select(tokens("url").alias("tokens"), "bad")), "rules")
    index = rules.select(F.element_at("tokens", 1).alias("token"), F.col("tokens").alias("wanted"))
    # Addresses repeat tokens far more than they repeat themselves, so each is judged once.
    addresses = pages.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).distinct()
    listed = addresses.withColumn("tokens", address_tokens(F.col("host"), F.col("path")))
    hits = listed.withColumn("token", F.explode("tokens")).join(index, "token").where(F.size(F.array_except("wanted", "tokens")) == 0)
    blocked = hits.select("host", "path").distinct().withColumn("learned", F.lit("block"))
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).join(blocked, ["host", "path"], "left")
    judged = judged.withColumn("rule", fixed_rule(F.col("host"), F.col("path")))
    fixed = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in RULES.items()])
    return judged.select("page_id", "host", "path", "rule", F.coalesce(fixed, "learned", F.lit("allow")).alias("verdict"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page. A page whose address names a document is labelled by that document:
    bad if its quality is 0 or it is toxic."""
    pages, labels = read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "labels")
    named = pages.select("url", F.regexp_extract(path(F.col("url")), "/([0-9]{1,18})(?:[/.]|$)", 1).try_cast("long").alias("doc_id"))
    bad = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return judge_pages(pages, named.join(bad, "doc_id"), Workspace(spark, "urls"))
