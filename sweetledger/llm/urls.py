"""Allow or block URLs by many pattern rules, found through their rarest literal token.

A rule names a host, which stands for its subdomains too, and the start of a path. Each rule
becomes a regular expression and is filed under the one whole token of its text that is rarest
over all URLs. A URL's own tokens fetch the rules filed under them, and only those expressions run.
The longest rule that fits decides. The rule list is an argument, so it is as small as the
caller's memory; URLs are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = r"[A-Za-z0-9]+"
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_of(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def rule_pattern(rule: str) -> str:
    """A rule such as ``example.net/en/`` as an expression over host and path together."""
    return r"(?:[^/]*\.)?" + re.escape(rule)


def rule_tokens(rule: str) -> list[str]:
    """The tokens that every fitting URL has; one at the rule's end may go on in the URL."""
    return re.findall(f"{TOKEN}(?![A-Za-z0-9]|$)", rule)


def token_counts(places: DataFrame, rules: Sequence[tuple[str, str]]) -> dict[str, int]:
    """In how many places (host, path) each token of the rules occurs: a row per such token."""
    wanted = sorted({t for rule, _ in rules for t in rule_tokens(rule)})
    found = places.select(F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), 0))).alias("t"))
    return {row.t: row["count"] for row in found.filter(F.col("t").isin(wanted)).groupBy("t").count().collect()}


def judge(urls: DataFrame, rules: Sequence[tuple[str, str]], otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to the rows of ``urls`` (url, ...).

    ``rules`` are (host and path start, verdict) pairs; the path start begins with a slash.
    Without a fitting rule, rule is null and the verdict is ``otherwise``; so it is for null
    and empty URLs and those without ://. Columns of ``urls`` with the new names are replaced.
    """
    placed = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    counts = token_counts(placed, rules)
    index: dict[str | None, list[tuple[str, str, str]]] = defaultdict(list)
    for rule, verdict in rules:
        rarest = min(rule_tokens(rule), key=lambda t: (counts.get(t, 0), t), default=None)
        index[rarest].append((rule, verdict, rule_pattern(rule)))
    index = dict(index)

    def fitting(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        filed = {t: [(rule, verdict, re.compile(p)) for rule, verdict, p in found] for t, found in index.items()}
        tokens = re.compile(TOKEN).findall
        for hosts, paths in batches:
            deciding = []
            for place in hosts + paths:
                fetched = [r for t in {None, *tokens(place)} for r in filed.get(t, ())]
                fits = [(rule, verdict) for rule, verdict, pattern in fetched if pattern.match(place)]
                deciding.append(max(fits, key=lambda r: len(r[0]), default=(None, None)))
            yield pd.DataFrame(deciding, columns=["rule", "verdict"], dtype=object)

    found = placed.withColumn("_found", F.pandas_udf(fitting, "rule string, verdict string")("host", "path"))
    return found.withColumns({"rule": F.col("_found.rule"), "verdict": F.coalesce("_found.verdict", F.lit(otherwise))}).drop("_found")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url")
    return judge(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
