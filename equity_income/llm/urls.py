"""URL filter: allow and block rules for hosts, their subdomains and paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Hex digits of a digest that the join compares; the full digest is checked afterwards.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _folder(path: Column, depth: Column) -> Column:
    """The path up to its ``depth``-th slash, that slash included; empty for depth 0."""
    return F.when(depth == 0, "").otherwise(F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``rules`` holds ``action`` (allow or block) and ``rule``, a host and a
    path such as ``example.com/shop/``.  A rule fits its host and all
    subdomains where the path starts with the rule's.  The longest fitting
    rule wins, of equally long ones a blocking one.  Without a fitting rule,
    ``rule`` is null and ``verdict`` is ``default``.  A null URL, or one
    without ``://``, has an empty host and path and fits no rule.  Columns of
    ``pages`` named like the four results are replaced.

    Each distinct URL is expanded into host suffixes and path prefixes, only
    as deep as the rules go, and these expressions meet the rules in an
    equi-join on short prefixes of their digests.
    """
    at = F.instr("rule", "/")
    rules = (
        rules.where("rule is not null and action is not null").distinct()
        .withColumn("rule_host", F.translate(F.when(at > 0, F.expr("left(rule, instr(rule, '/') - 1)")).otherwise(F.col("rule")), _UPPER, _LOWER))
        .withColumn("rule_path", F.when(at > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise(""))
        .withColumn("labels", F.size(F.split("rule_host", r"\.")))
        .withColumn("depth", F.size(F.split("rule_path", "/")) - 1)
    )
    deepest = rules.agg(F.max("labels"), F.max("depth")).first()
    most_labels, most_depth = deepest[0] or 0, deepest[1] or 0
    rules = rules.withColumn("digest", F.sha2(F.concat("rule_host", _folder(F.col("rule_path"), F.col("depth"))), 256))

    urls = pages.select(F.col("url").alias("seen_url")).where("seen_url is not null").distinct()
    urls = urls.withColumns({"seen_host": url_host(F.col("seen_url")), "seen_path": url_path(F.col("seen_url"))}).where("seen_host != ''")
    host_labels = F.size(F.split("seen_host", r"\."))
    suffixes = urls.withColumn("suffix_labels", F.explode(F.sequence(F.lit(1), F.least(host_labels, F.lit(max(most_labels, 1))))))
    expressions = suffixes.withColumn(
        "folders", F.explode(F.sequence(F.lit(0), F.least(F.size(F.split("seen_path", "/")) - 1, F.lit(most_depth))))
    ).withColumn(
        "seen_digest",
        F.sha2(F.concat(F.call_function("substring_index", F.col("seen_host"), F.lit("."), -F.col("suffix_labels")), _folder(F.col("seen_path"), F.col("folders"))), 256),
    )
    fits = expressions.join(
        rules,
        (F.left("seen_digest", F.lit(PREFIX_DIGITS)) == F.left("digest", F.lit(PREFIX_DIGITS)))
        & (F.col("seen_digest") == F.col("digest"))
        & F.startswith("seen_path", "rule_path"),
    )
    best = fits.groupBy("seen_url").agg(
        F.max(F.struct(F.length("rule").alias("n"), (F.col("action") == "block").alias("blocks"), "rule", "action")).alias("best")
    )
    kept = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    return pages.select(*(pages[f"`{c}`"] for c in kept)).join(best, F.col("url") == F.col("seen_url"), "left").select(
        *(F.col(f"`{c}`") for c in kept),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )
