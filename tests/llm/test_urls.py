"""Tests for URL filter rules and the tree model's held-out accuracy. All URLs are synthetic."""

import random

from pyspark.sql.functions import lit

from odograph.llm.urls import Rule, entropy, fit_url_filter, classify_urls
from tests.llm.corpora import add_extra_columns

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, blocking digit-heavy hosts, the .bad TLD and deep paths with many params."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        is_digit_heavy, has_deep_path, has_many_params = (
            rng.random() < probability for probability in (0.15, 0.4, 0.4)
        )
        host = "".join(rng.choices("a0123456789" if is_digit_heavy else "aeinrst", k=8))
        tld = rng.choice(["one", "two", "six", "bad"])
        path = "/ab" * (6 if has_deep_path else 2)
        query = "&".join(["k=v"] * (5 if has_many_params else 1))
        is_blocked = (
            is_digit_heavy or tld == "bad" or (has_deep_path and has_many_params)
        )
        rows.append((f"http://{host}.{tld}{path}?{query}", is_blocked))
    return rows


def test_classifies_held_out_urls_accurately_without_python_udfs(spark):
    training_rows = generate_labelled_urls(0, 3000) + [
        (None, False),
        ("http://a.one", None),
    ]
    labelled_df = add_extra_columns(
        spark.createDataFrame(training_rows, LABELLED_SCHEMA), "lot"
    )
    model = fit_url_filter(labelled_df, max_rows=1500)
    classified_df = classify_urls(
        spark.createDataFrame(generate_labelled_urls(1, 500), LABELLED_SCHEMA), model
    )
    assert (
        sum((row.verdict == "block") == row.blocked for row in classified_df.collect())
        >= 495
    )
    assert (
        "EvalPython"
        not in classified_df._jdf.queryExecution().executedPlan().toString()
    )


def test_applies_longest_matching_rule_and_handles_edge_case_rows(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/")]
    expected = {
        "HTTP://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?u=http://b/es/": ("example.org", "", None, "allow"),
        "x://É.net:80/a\nb": ("É.net:80", "/a\nb", None, "allow"),
        "://" + "a" * 200_000: ("a" * 200_000, "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = spark.createDataFrame(
        [(None, url) for url in expected] * 2, "page_id long, url string"
    )
    untrained_model = fit_url_filter(spark.createDataFrame([], LABELLED_SCHEMA))
    pages_df = add_extra_columns(pages_df, "host", "verdict", "entropy", "page")
    rows = classify_urls(pages_df, untrained_model, rules).collect()
    assert len(rows) == 2 * len(expected) and rows[0].entropy == rows[0].page == "mine"
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert classify_urls(pages_df.limit(0), untrained_model).isEmpty()


def test_entropy(spark):
    texts = ["", "aaaa", "abab", "ab😀d"]
    assert spark.range(1).select(*(entropy(lit(text)) for text in texts)).first() == (
        0,
        0,
        1,
        2,
    )
