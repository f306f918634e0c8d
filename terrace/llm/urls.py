"""URL allowlists and blocklists, matched by hash using only built-in Spark functions.

Each URL is expanded into lookup expressions: the host suffixes and path prefixes that a rule could
match. These are equi-joined to the rules on the first four bytes of their SHA-256 digests, and the
full digests confirm each match. The cost per URL doesn't depend on the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.documents import nest_row, unnest_row
from terrace.operators.skew import prepare_skew_join
from terrace.scratch import materialize

VERDICTS = ("allow", "block")

_PREFIX_HEX_DIGITS = 8


def parse_url_parts(url: Column) -> dict[str, Column]:
    """Extract `host` (lowercased, including any port) and `path`; both are empty without `://`."""
    url_or_empty = F.coalesce(url, F.lit(""))
    host, path = (
        F.regexp_extract(url_or_empty, r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and `verdict` to each row of `pages` from its `url`.

    `rules` has `host`, `path` and `verdict` ('allow' or 'block'). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence; ties go
    to the longer host, then to 'block'. If no rule matches, including for null and malformed URLs,
    `rule` is null and the verdict is `default`.

    A rule without a path matches every path. Rules with no host or an unknown verdict are ignored.
    Duplicate pages are preserved. Existing columns with the four output names are overwritten.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = _hash_rules(rules)
    parsed_pages = nest_row(pages, **parse_url_parts(F.col("url")))
    lookups = _build_lookup_expressions(
        parsed_pages.select("host", "path").distinct(), rules
    )
    matches = lookups.join(rules, "prefix").where(
        F.col("digest") == F.col("rule_digest")
    )
    precedence = F.struct(F.length("rule"), "labels", "verdict", "rule")
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    return unnest_row(
        parsed_pages.join(
            prepare_skew_join(best_matches, "host"), ["host", "path"], "left"
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Hash and materialize valid rules, so Spark's broadcast decision uses their actual size."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    hashed = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    ).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        _label_count(host).alias("labels"),
        F.length(path).alias("path_chars"),
        _digest(host, path).alias("rule_digest"),
    )
    return materialize(
        hashed.distinct().withColumn("prefix", _hash_prefix(F.col("rule_digest")))
    )


def _build_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash each URL's (host suffix, path prefix) pairs, limited to the lengths used by `rules`."""
    rule_lengths = rules.agg(
        F.collect_set("labels"), F.collect_set("path_chars")
    ).first()
    label_counts, path_lengths = (
        F.lit(sorted(sizes)).cast("array<int>") for sizes in rule_lengths
    )
    host, path = F.col("host"), F.col("path")
    suffixes = F.transform(
        F.filter(label_counts, lambda num_labels: num_labels <= _label_count(host)),
        lambda num_labels: F.array_join(
            F.slice(F.split(host, r"\."), -num_labels, num_labels), "."
        ),
    )
    prefixes = F.transform(
        F.filter(path_lengths, lambda length: length <= F.length(path)),
        lambda length: F.left(path, length),
    )
    return (
        urls.withColumn("host_suffix", F.explode(suffixes))
        .withColumn("path_prefix", F.explode(prefixes))
        .select(
            "host",
            "path",
            _digest(F.col("host_suffix"), F.col("path_prefix")).alias("digest"),
        )
        .withColumn("prefix", _hash_prefix(F.col("digest")))
    )


def _digest(host: Column, path: Column) -> Column:
    # The separator can't appear in a URL's host or path, so the concatenation is unambiguous.
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def _hash_prefix(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, _PREFIX_HEX_DIGITS), 16, 10).cast("bigint")


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
