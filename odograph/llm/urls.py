"""Rule-based URL filtering, falling back to boosted trees on URL features if no rule matches.

Features, trees and rules are all built-in expressions, so classification runs in the scan stage.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
)

from odograph.llm.boosting import Boosting, Split, probability_sql
from odograph.llm.frames import bounded_sample
from odograph.primitives.joins import lookup
from odograph.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Maps each suffix kind to its URL component and extraction regex.
_SUFFIXES = {
    "top_level": ("host", r"(?:^|\.)([^.]*+)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """The boosted trees, plus the labelled URL count and block rate for each suffix."""

    forest: list[Split | float]
    suffix_statistics: DataFrame


def host_of(url: Column) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """Extract the path: after the host, up to ``?`` or ``#``."""
    return _part(url, 2)


def fit_url_filter(
    labelled_urls: DataFrame,
    boosting: Boosting = Boosting(),
    max_rows: int = 20_000,
    min_suffix_urls: int = 20,
) -> UrlModel:
    """Train a classifier on ``url`` and its ``blocked`` label, ignoring null labels.

    Suffix statistics cover all labelled rows. Suffixes with fewer than ``min_suffix_urls`` URLs
    are treated as unseen to avoid target leakage. The trees are fitted on a sample of at most
    ``max_rows`` distinct rows. Without labels, the model blocks nothing.
    """
    training_urls = labelled_urls.select("url", col("blocked").cast("int")).filter(
        "blocked IS NOT NULL"
    )
    suffix_stats = (
        _with_url_parts(training_urls)
        .unpivot("blocked", list(_SUFFIXES), "kind", "suffix")
        .groupBy("kind", "suffix")
        .agg(count("*").alias("urls"), avg("blocked").alias("rate"))
        .filter(col("urls") >= min_suffix_urls)
    )
    suffix_stats = materialize(suffix_stats, "suffix-statistics")
    feature_names = list(_feature_columns())
    sample = _with_features(bounded_sample(training_urls, max_rows), suffix_stats)
    rows = sorted(sample.select("blocked", *feature_names).collect())
    matrix = np.array(rows, float).reshape(len(rows), len(feature_names) + 1)
    return UrlModel(
        boosting.fit(feature_names, matrix[:, 1:], matrix[:, 0]), suffix_stats
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` of each row's ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches,
    the verdict is block when ``block_score >= threshold`` and allow otherwise. A URL that is null
    or lacks ``://`` has an empty host and path. Rows are classified independently, so duplicates
    and null ids are preserved. Existing columns with the same names are overwritten.
    """
    output_cols = ["host", "path", "rule", "block_score", "verdict"]
    nested_pages = pages.drop(*output_cols).select("url", struct("*").alias("page"))
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    null_rule = lit(None).cast("struct<name: string, verdict: string>")
    model_verdict = when(col("block_score") >= threshold, "block").otherwise("allow")
    return (
        _with_features(nested_pages, model.suffix_statistics)
        .withColumn("block_score", expr(probability_sql(model.forest)))
        .withColumn("fitting", coalesce(*map(_match_rule, sorted_rules), null_rule))
        .withColumn("rule", col("fitting.name"))
        .withColumn("verdict", coalesce("fitting.verdict", model_verdict))
        .select("page.*", *output_cols)
    )


def _match_rule(rule: Rule) -> Column:
    host_matches = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    name = lit(rule.host + rule.path)
    verdict = lit(rule.verdict)
    rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
    return when(host_matches & col("path").startswith(rule.path), rule_struct)


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    return df.withColumns(
        {"url": url, "host": host_of(url), "path": path_of(url)}
    ).withColumns(
        {
            kind: regexp_extract(part, pattern, 1)
            for kind, (part, pattern) in _SUFFIXES.items()
        }
    )


def _with_features(df: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    df = _with_url_parts(df)
    for kind in _SUFFIXES:
        kind_stats = suffix_stats.filter(col("kind") == kind).select(
            "suffix", "urls", "rate"
        )
        df = lookup(df, kind_stats.toDF(kind, f"{kind}_urls", f"{kind}_rate"), [kind])
    return df.withColumns(
        {name: value.cast("double") for name, value in _feature_columns().items()}
    )


def _feature_columns() -> dict[str, Column]:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    stat_cols = [
        f"{kind}_{metric}" for kind in _SUFFIXES for metric in ("urls", "rate")
    ]
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _count_occurrences(host, "."),
        "path_depth": _count_occurrences(path, "/"),
        "host_hyphens": _count_occurrences(host, "-"),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        **{name: coalesce(name, lit(-1)) for name in stat_cols},
    }


def _count_occurrences(text: Column, character: Column | str) -> Column:
    return length(text) - length(replace(text, lit(character)))


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))


def entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""
    characters = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        characters, lambda char: _count_occurrences(text, char) / length(text)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
