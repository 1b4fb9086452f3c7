"""Allow or block pages using host and path rules, without joining the pages to the rules.

A rule's *key* is its host followed by its path, such as ``example.com/de/``, and its *shape* is its host label count
and path length. A URL has one candidate key per shape, built from the corresponding host suffix and path prefix. A
Bloom cascade over the candidate keys of all pages identifies exactly which are rules, and a second cascade over the
rules identifies which of those block. Rule evaluation is then a projection using built-in functions, so it is
unaffected by host skew.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.llm.bloom_cascade import BloomCascade
from viewtally.operators.scaling import materialise

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
MAX_SHAPES = 100_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased. The path continues
    to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's. Precedence is longest key, then longest host, then ``block``. If no rule matches, ``rule`` is
    null and the verdict is ``default``. A null rule path is treated as empty. A rule is ignored if it has no host, a
    non-empty path without a leading slash, or a verdict other than ``allow`` or ``block``.

    URLs may have any length. Duplicate rows and other columns are preserved, and empty input gives an empty result.
    ``pages`` is scanned more than once, so its URLs must be deterministic.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    rules = materialise(_prepare_rules(rules))
    shapes = _collect_rule_shapes(rules)
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed_pages = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    candidate_keys = F.transform(shapes, _candidate_key)

    rule_filter = BloomCascade.of(
        rules, parsed_pages.select(F.explode(candidate_keys).alias("key"))
    )
    block_filter = BloomCascade.of(rules.filter(F.col("verdict") == BLOCK), rules)

    best_match = F.array_max(
        F.transform(F.filter(candidate_keys, rule_filter.holds), _precedence_key)
    )["key"]
    verdict = (
        F.when(F.col("rule").isNull(), default)
        .when(block_filter.holds(F.col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    return parsed_pages.withColumn("rule", best_match).withColumn("verdict", verdict)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce(F.col("path"), F.lit(""))
    is_valid = (
        host.rlike(r"\A[^/]+\z")
        & path.rlike(r"\A(/|\z)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return rules.filter(is_valid).select(
        F.concat(host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.char_length(path).alias("path_length"),
        "verdict",
    )


def _collect_rule_shapes(rules: DataFrame) -> Column:
    """Collect the rules' distinct (label count, path length) pairs into a constant array column."""
    shapes = rules.select("labels", "path_length").distinct().take(MAX_SHAPES + 1)
    if len(shapes) > MAX_SHAPES:
        raise ValueError(f"the rules have more than {MAX_SHAPES} shapes")
    shapes_json = json.dumps([shape.asDict() for shape in sorted(shapes)])
    return F.from_json(F.lit(shapes_json), "array<struct<labels int, path_length int>>")


def _candidate_key(shape: Column) -> Column:
    """Build the URL's key for ``shape``. A shorter host or path is used in full, which is still a valid candidate."""
    domain = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -shape["labels"]
    )
    return F.concat(domain, F.left(F.col("path"), shape["path_length"]))


def _precedence_key(key: Column) -> Column:
    host_length = F.char_length(F.substring_index(key, "/", 1))
    return F.struct(
        F.char_length(key).alias("length"),
        host_length.alias("host_length"),
        key.alias("key"),
    )
