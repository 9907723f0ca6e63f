"""Test URL filtering against a brute-force rule search. All URLs are synthetic."""

from __future__ import annotations

import posixpath
from itertools import product
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.bloom import MAX_FILTER_BYTES, build_filter, might_contain
from tallyhouse.llm.corpus import create_lookup_table
from tallyhouse.llm.url_filter import (
    DEFAULT_RULES,
    URL_VERDICTS_SQL,
    apply_url_rules,
    create_rule_table,
    read_rule_files,
    url_verdicts,
)
from tallyhouse.llm.urls import normalize_urls
from tests.llm.support import with_colliding_columns
from tests.support import collect_sorted_rows, get_sample_folder


def pages(spark, rows):
    return with_colliding_columns(
        create_lookup_table(spark, rows, "page_id long, url string")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select(F.col("id").cast("string").alias("key"), "id")
    matches = might_contain(
        build_filter(keys_df.filter("id < 10000")),
        keys_df.select(F.xxhash64("key")).toArrow()[0].to_numpy(),
    )
    assert matches[:10_000].all() and matches[10_000:].mean() < 0.004


def test_default_rules_handle_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/x?y#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://É.example.org/en/12": (
            "É.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://a.com/fr/?u=http://b.com/de/": ("a.com", "/fr/", "com/fr/", "allow"),
        "x://.com/de/\n"
        + "y" * 100_000: (".com", "/de/\n" + "y" * 100_000, "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    }
    result_df = apply_url_rules(
        pages(spark, enumerate(cases)), create_rule_table(spark, DEFAULT_RULES)
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 32])
def test_longest_matching_rule_applies_even_with_saturated_bloom_filter(
    spark, as_if_large, filter_bytes
):
    rng = Random(0)

    def generate_host_and_path(num_labels: int, path_length: int) -> tuple[str, str]:
        return ".".join(
            rng.choices(["a", "b", "ab", "c"], k=num_labels)
        ), "/" + "".join(rng.choices("xy/", k=path_length))

    rules = [
        (
            rng.choice(["allow", "block"]),
            *generate_host_and_path(rng.randint(1, 3), rng.randint(2, 4)),
        )
        for _ in range(200)
    ]
    url_parts = [
        generate_host_and_path(rng.randint(1, 4), rng.randint(0, 6)) for _ in range(600)
    ] + [rules[0][1:]] * 300

    def get_expected_match(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + prefix), verdict == "block", domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matching_rules)[2:] if matching_rules else (None, "block")

    urls_df = pages(
        spark, enumerate(f"https://{host}{path}" for host, path in url_parts)
    )
    result_df = apply_url_rules(
        urls_df, create_rule_table(spark, rules), "block", filter_bytes
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, *parts, *get_expected_match(*parts))
        for page_id, parts in enumerate(url_parts)
    ]


def test_handles_duplicate_rows_incomplete_rules_and_empty_tables(spark):
    urls_df = pages(spark, [(1, "x://a.net"), (1, "x://a.net"), (None, "x://b.org/p")])
    rules_df = create_rule_table(
        spark,
        [
            ("block", "NET", None),
            ("block", "org", "p"),
            (None, "a.net", ""),
            ("allow", None, "/"),
        ],
    )
    assert collect_sorted_rows(
        apply_url_rules(urls_df, rules_df), "page_id", "rule"
    ) == [(None, "org/p"), (1, "net"), (1, "net")]
    assert (
        collect_sorted_rows(
            apply_url_rules(urls_df, create_rule_table(spark, [])), "verdict"
        )
        == [("allow",)] * 3
    )
    assert apply_url_rules(pages(spark, []), rules_df).collect() == []


def test_normalizes_variants_of_blocked_urls(spark):
    blocked = ("example.org", "/es/x", "block")
    cases = {
        "http://Example.org:8080/es/x": blocked,
        "http://good.com:a@b@example.org./es/x": blocked,
        " http://%45xample.org/%65s/\tx ": blocked,
        "http://example.org\\es\\x": blocked,
        "http://example.org/../fr/%2e%2E//es/./x?y": blocked,
        "http://example.org/es/../a+b%/%zz": ("example.org", "/a+b%/%zz", "allow"),
        "http://example.org@other.net": ("other.net", "/", "allow"),
        "http://[::1]:80/" + "y/" * 5000: ("[::1]", "/" + "y/" * 5000, "allow"),
        "http://a.net/café/1": ("a.net", "/café/1", "block"),
        "example.org/es/": ("", "", "allow"),
        None: ("", "", "allow"),
    }
    rules_df = create_rule_table(
        spark, [*DEFAULT_RULES, ("block", "A.net.:80", "/caf%c3%a9")]
    )
    result_df = apply_url_rules(pages(spark, enumerate(cases)), rules_df, resolve=True)
    assert collect_sorted_rows(result_df.drop("rule")) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


def test_dot_segment_normalization_matches_posix_normpath(spark):
    paths = [
        "/top/" + "/".join(segments)
        for segments in product(["", ".", "..", "a", "..b"], repeat=4)
    ]
    result_df = normalize_urls(
        pages(spark, enumerate(f"http://a.net{path}/end" for path in paths))
    )
    assert collect_sorted_rows(result_df, "page_id", "path") == list(
        enumerate(posixpath.normpath(f"{path}/end") for path in paths)
    )


def test_read_rule_files_parses_domains_urls_and_hosts_entries(spark, tmp_path):
    lines = [
        "# ads",
        "",
        "a.net # note",
        "0.0.0.0 b.net\tc.net",
        "::1 d.net",
        "*.e.net",
        "10.0.0.1 # note",
    ]
    (tmp_path / "list.txt").write_text(
        "\n".join([*lines, "https://f.net/ads/", "g.net/page?id=1"])
    )
    hosts = ["10.0.0.1", "a.net", "b.net", "c.net", "d.net", "e.net"]
    expected = [*(("block", host, "") for host in hosts), ("block", "f.net", "/ads/")]
    assert collect_sorted_rows(read_rule_files(spark, str(tmp_path))) == expected


def test_sample_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS FROM '{get_sample_folder('sf0.01')}/pages.parquet'"
    )
    assert collect_sorted_rows(
        url_verdicts(spark, get_sample_folder("sf0.01"))
    ) == sorted(connection.sql(URL_VERDICTS_SQL).fetchall())
