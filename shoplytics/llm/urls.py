"""Allowing and blocking URLs by pattern rules.

A rule names a host and the start of a path. Each rule is indexed under the rarest of its literal
tokens, counted over the URLs at hand, and a URL's own tokens fetch the few rules it can match; only
those run their regular expression. URLs with the same host and path are judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """From the first `://` to `/`, `?`, `#` or the end, A-Z lower-cased; empty without one."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), AFTER_SCHEME, 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without a `://`."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), AFTER_SCHEME, 2)


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.split(text, "[./]"))


def _closed(path: Column) -> Column:
    """The rule's path up to its last `/` or `.`: what follows may be only the start of a token."""
    return F.regexp_extract(path, r"(?s)^(.*[./])?", 1)


def rule_index(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """rule, verdict, pattern and the `token` to find each rule by, the rarest in `addresses`.

    Tokens that no address has come first, ties go by code point. A rule without any host or closed
    path token is found by the empty token, which every address gets.
    """
    host, path = F.coalesce("host", F.lit("")), F.coalesce("path", F.lit(""))
    rules = rules.select(
        F.concat(host, path).alias("rule"), "verdict",
        F.concat(F.lit(r"(?s)^(?:[^/]*\.)?\Q"), F.replace(host, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                 F.lit(r"\E\Q"), F.replace(path, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                 F.lit(r"\E")).alias("pattern"),
        F.explode(_tokens(F.concat(host, F.lit("/"), _closed(path)))).alias("token"))
    seen = addresses.select(F.explode(_tokens(F.concat("host", "path"))).alias("token"))
    counts = seen.join(rules.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarity = F.struct(F.col("token") == "", F.coalesce("count", F.lit(0)), "token")
    return (rules.join(counts, "token", "left").groupBy("rule", "verdict", "pattern")
            .agg(F.min_by("token", rarity).alias("token")))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """`pages` (url) with host, path, rule and verdict.

    `rules` has host, path and verdict. A rule fits its host and all subdomains if the URL's path
    starts with the rule's; the longest fitting rule decides, of equally long ones the first by code
    point, of contradicting copies the first verdict. Without one, rule is null and the verdict is
    `default`; so it is for null URLs and such without `://`, whose host and path are empty. Every
    row is kept, repeated ones too.
    """
    own = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": host_of("url"), "path": path_of("url")})
    addresses = own.select("host", "path").distinct()
    index = stored(rule_index(rules, addresses), "url-rules")
    tokens = addresses.withColumn("token", F.explode(
        F.array_union(_tokens(F.concat("host", "path")), F.array(F.lit("")))))
    fitting = tokens.join(index, "token").where(F.rlike(F.concat("host", "path"), F.col("pattern")))
    best = fitting.groupBy("host", "path").agg(
        F.min(F.struct((-F.length("rule")).alias("size"), "rule", "verdict")).alias("best"))
    decided = stored(best.select("host", "path", "best.rule", "best.verdict"), "url-verdicts")
    return own.join(decided, ["host", "path"], "left").select(
        *[own[c] for c in own.columns], "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))
