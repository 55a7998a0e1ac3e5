"""URL filtering with a rule list and with association rules mined from its verdicts.

A listed rule holds for a host, its subdomains and all paths that start with the
rule's path; the longest fitting rule decides. URLs that no rule fits are judged
by what the judged ones have in common: Spark's FP-growth mines combinations of
URL tokens (host labels and path segments) that go with a verdict, pruned by
support and confidence. The top-level domain is no token, so that a few listed
sites don't decide over all others under it. Every mined rule is filed under one
of its tokens, so a URL only meets rules that share a token with it.

A null URL, or one without ``://``, has an empty host and path. URLs that fit no
rule of either kind are allowed. Of equally confident mined rules the one with
more support decides, then "block" before "allow". Repeated rows are judged
alike, an empty table gives an empty one, and columns with the names of new ones
are replaced. Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.8

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A verdict for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a null URL or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def url_path(url: Column) -> Column:
    """The path up to the query or fragment, under the same terms as ``url_host``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as ``size, rule, verdict``; null where none fits."""
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(len(rule.host + rule.path)).alias("size"), F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in rules
    ]
    return F.array_max(F.array(*fitting))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels but the last, and path segments; numbers, which name single pages, are left out."""
    parts = F.split(host, r"\.")
    labels = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda x: F.concat(F.lit("host "), x))
    segments = F.transform(F.filter(F.split(path, "/"), lambda x: (x != "") & ~x.rlike(r"^[0-9]+(\.[a-z]+)?$")), lambda x: F.concat(F.lit("path "), x))
    return F.array_sort(F.array_distinct(F.concat(labels, segments)))


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``tokens, verdict, confidence, support`` from rows of ``tokens, verdict``.

    The number of rules depends on the support asked for, not on the number of
    rows. A rule is dropped when one with fewer tokens is as confident.
    """
    judged = judged.select(F.array_append("tokens", F.concat(F.lit("verdict "), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(judged)
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict ") & ~F.exists("antecedent", lambda x: x.startswith("verdict ")))
    rules = rules.select(F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 9, 99).alias("verdict"), "confidence", "support")
    shorter = rules.select(F.col("tokens").alias("fewer"), F.col("verdict").alias("same"), F.col("confidence").alias("as_good"), F.col("tokens")[0].alias("key"))
    longer = rules.withColumn("key", F.explode("tokens"))
    beaten = (F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0) & (F.col("same") == F.col("verdict")) & (F.col("as_good") >= F.col("confidence"))
    redundant = longer.join(shorter, "key").where(beaten).select("tokens", "verdict").distinct()
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, verdict`` for the sets in which all tokens of a rule occur; the most confident rule decides."""
    index = rules.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("needed"), "verdict", "confidence", "support")
    met = token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    met = met.where(F.size(F.array_except("needed", "tokens")) == 0)
    return met.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best")).select("tokens", F.col("best.verdict").alias("verdict"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``pages`` (with a column ``url``) plus ``host, path, rule, verdict``; ``rule`` is null where a mined rule or none decided."""
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("_listed", listed_rule(F.col("host"), F.col("path"), rules)).withColumn("_tokens", url_tokens(F.col("host"), F.col("path")))
    mined = mine_rules(judged.where("_listed is not null").select(F.col("_tokens").alias("tokens"), F.col("_listed.verdict").alias("verdict")))
    open_sets = judged.where("_listed is null").select(F.col("_tokens").alias("tokens")).distinct()
    verdicts = match_rules(open_sets, mined).select(F.col("tokens").alias("_tokens"), F.col("verdict").alias("_mined"))
    return judged.join(verdicts, "_tokens", "left").select(
        *kept, "host", "path", F.col("_listed.rule").alias("rule"), F.coalesce("_listed.verdict", "_mined", F.lit(ALLOW)).alias("verdict")
    )
