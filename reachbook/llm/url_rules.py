"""URL filtering by rules that are indexed by their rarest literal token.

A rule is a regular expression over ``host + path`` together with the tokens
(runs of ASCII letters and digits) that every match must contain. Each rule is
filed under the one of its tokens that the fewest URLs hold. A URL looks up its
own tokens and runs only the regular expressions found there, so the work for a
URL follows the few rules that could fit, not the length of the rule list.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachbook.llm.common import read_table

TOKEN = re.compile(r"[0-9A-Za-z]+")
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Of several rules that match, the lowest ``level`` wins, then the longest name, then the first by name."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    level: int = 0


def site_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for ``host`` and all its subdomains, where the URL's path starts with ``path``."""
    host = host.lower()
    # The last token of a path may go on in the URL, so it counts only where the rule goes on after it.
    whole = re.sub(r"[0-9A-Za-z]+$", "", path)
    tokens = tuple(TOKEN.findall(host + (whole if path.startswith("/") else "")))
    return UrlRule(host + path, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", tokens, verdict)


def word_rule(word: str, verdict: str = BLOCK) -> UrlRule:
    """A rule for hosts that hold ``word`` between dots, hyphens or the ends; any site rule goes before it."""
    pattern = rf"(?:[^/]*[.-])?{re.escape(word)}(?=[./-]|$)"
    return UrlRule(word, pattern, tuple(TOKEN.findall(word)), verdict, level=1)


#: Sections of sites that are taken or left, as (host, path, verdict).
SITE_RULES = (
    site_rule("com", "/", ALLOW),
    site_rule("example.com", "/en/", BLOCK),
    site_rule("www.example.com", "/en/", ALLOW),
    site_rule("net", "/es/", BLOCK),
    site_rule("net", "/fr/", BLOCK),
)

#: Host names that mark spam wherever no site rule says otherwise.
SPAM_RULES = tuple(word_rule(w) for w in ("spam-farm", "cheap-pills", "casino", "viagra", "payday-loans"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower case for A-Z only) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def token_counts(urls: DataFrame, rules: Iterable[UrlRule]) -> dict[str, int]:
    """How many rows of ``urls`` (columns host, path) hold each token of the rules; one number for each token."""
    wanted = sorted({t for r in rules for t in r.tokens})
    if not wanted:
        return {}
    tokens = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit("[0-9A-Za-z]+"), F.lit(0)))
    rows = urls.select(F.explode(tokens).alias("token")).where(F.col("token").isin(wanted)).groupBy("token").count()
    return {r["token"]: r["count"] for r in rows.collect()}


def index_rules(rules: Iterable[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest token; those without a token are under the empty text and always run."""
    index: dict[str, list[UrlRule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge_urls(
    pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", id_column: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Verdict for every row: id, host, path, rule (null if none fits) and verdict (``default`` if none fits).

    Null, empty and malformed URLs have an empty host and path, which no site
    rule fits. Repeated rows are judged each on its own; other columns of
    ``pages`` are not read. The rule list is code or configuration and goes to
    every task; nothing that grows with the pages does.
    """
    rules = tuple(rules)
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    index = index_rules(rules, token_counts(parts, rules))
    verdicts = {r.name: r.verdict for r in rules}

    @F.pandas_udf("string")
    def winning(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = {t: [(re.compile(r.pattern), r.level, r.name) for r in found] for t, found in index.items()}

        def best(address: str) -> str | None:
            fits = [
                (level, -len(name), name)
                for token in {"", *TOKEN.findall(address)} & compiled.keys()
                for pattern, level, name in compiled[token]
                if pattern.match(address)
            ]
            return min(fits)[-1] if fits else None

        for batch in batches:
            yield batch.map(best).astype(object)

    verdict = F.lit(default)
    for name, value in verdicts.items():
        if value != default:
            verdict = F.when(F.col("rule") == name, value).otherwise(verdict)
    return parts.withColumn("rule", winning(F.concat("host", "path"))).withColumn("verdict", verdict)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page by the site rules, and by host names known for spam where none fits.

    ``rule`` names the site rule; it is null for verdicts that rest on a host name or the default.
    """
    judged = judge_urls(read_table(spark, root, "pages"), SITE_RULES + SPAM_RULES)
    return judged.withColumn("rule", F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule")))
