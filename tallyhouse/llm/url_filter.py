"""URL allowlist and blocklist filtering, using a blocked Bloom filter to prefilter an exact hash join.

A rule is a canonical URL: a lowercase host followed by a path prefix. Each page's URL is expanded into the few rule
keys that could match it, and these are probed against a Bloom filter of the rules. Pages with no candidates skip the
join. The rest are joined with the rule table to remove false positives, so the rule table can be of any size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array, append_columns
from tallyhouse.llm.bloom import MAX_FILTER_BYTES, build_filter, might_contain
from tallyhouse.llm.corpus import read_table, create_lookup_table
from tallyhouse.llm.urls import (
    HOST_AND_PATH,
    ascii_lower,
    normalize_host,
    normalize_urls,
    percent_decode,
    parse_urls,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Each rule is (verdict, host, path).
DEFAULT_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

_RULE_COLUMNS = ("verdict", "host", "path")

URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, DEFAULT_RULES))}),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '{HOST_AND_PATH}', 1),
            '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host,
        regexp_extract(coalesce(url, ''), '{HOST_AND_PATH}', 2) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame for `apply_url_rules` from a small set of rules."""
    return create_lookup_table(spark, rules, "verdict string, host string, path string")


def read_rule_files(spark: SparkSession, path: str, verdict: str = BLOCK) -> DataFrame:
    """Read rules from text files with one domain, URL or hosts file entry (`address domain...`) per line.

    `#` starts a comment. URLs with a query string are skipped, since the rule would match any query on that page.
    """
    line = F.regexp_replace(
        "value", r"#.*|^\s*(?:[\d.]+|\p{XDigit}*:\p{XDigit}*:\S*)\s+(?=[^\s#])", ""
    )
    entries = spark.read.text(path).select(
        F.explode(F.regexp_extract_all(line, F.lit(r"\S+"), 0)).alias("entry")
    )
    host, prefix = (
        F.regexp_extract("entry", r"^(?:\w+://)?(?:\*\.)?([^/]*)(.*)", group)
        for group in (1, 2)
    )
    return (
        entries.filter(~F.col("entry").contains("?"))
        .select(F.lit(verdict), host, prefix)
        .toDF(*_RULE_COLUMNS)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    resolve: bool = False,
) -> DataFrame:
    """Apply `(verdict, host, path)` rules and return `(page_id, host, path, rule, verdict)` for each page.

    The host follows the first `://` and is ASCII-lowercased; the path runs from there to any query or fragment. A rule
    matches its host and all subdomains if the path starts with the rule's path. The longest match wins; ties go to
    `block`, then to the lexicographically last rule. Unmatched pages get the `default` verdict.
    With `resolve`, URLs are normalized so a port, username, escape or `..` cannot bypass a rule; see `normalize_urls`.

    A URL that is null or has no `://` has an empty host and path. Rows with null or duplicate IDs are each evaluated.
    Rules without a verdict or host are ignored, and a rule without a path matches every path. Inputs may be empty.
    """
    if resolve:
        rules = rules.select(
            "verdict", normalize_host(F.col("host")), percent_decode(F.col("path"))
        ).toDF(*_RULE_COLUMNS)
    normalized_rules = _normalize_rules(rules)
    urls = normalize_urls(pages) if resolve else parse_urls(pages)
    probed = materialize(
        _with_candidate_rules(urls, normalized_rules, max_filter_bytes)
    )
    unmatched = probed.filter("size(possible) = 0").select("page_id", "host", "path")
    candidates = probed.select(
        "row", "page_id", "host", "path", F.explode("possible").alias("key")
    )
    ranked_match = F.struct(
        F.length("key"),
        F.col("verdict") == BLOCK,
        F.col("key").alias("rule"),
        "verdict",
    )
    best_matches = (
        join_lookup(candidates, normalized_rules, "key")
        .groupBy("row", "page_id", "host", "path")
        .agg(F.max(F.when(F.col("verdict").isNotNull(), ranked_match)).alias("best"))
        .select("page_id", "host", "path", "best.rule", "best.verdict")
    )
    return best_matches.unionByName(unmatched, allowMissingColumns=True).fillna(
        {"verdict": default}
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.regexp_replace(F.coalesce("path", F.lit("")), r"^(?=[^/])", "/")
    return materialize(
        rules.filter("verdict IS NOT NULL AND host != ''")
        .groupBy(
            F.concat(host, path).alias("key"),
            _count_host_labels(host).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(F.max("verdict"))
            .alias("verdict")
        )
    )


def _with_candidate_rules(
    places: DataFrame, rules: DataFrame, max_filter_bytes: int
) -> DataFrame:
    """Add a unique `row` ID and the candidate rule keys that pass the Bloom filter to each parsed URL."""
    bloom_filter = places.sparkSession.sparkContext.broadcast(
        build_filter(rules, max_filter_bytes)
    )
    # A key can only match if its host label count and path length occur in the rules.
    label_counts, path_lengths = (
        F.lit(sizes).cast("array<int>") for sizes in _collect_rule_lengths(rules)
    )
    host, path = F.col("host"), F.col("path")
    domains = F.transform(
        F.filter(label_counts, lambda n: n <= _count_host_labels(host)),
        lambda n: _host_suffix(host, n),
    )
    prefixes = F.transform(
        F.filter(path_lengths, lambda n: n <= F.length(path)), lambda n: F.left(path, n)
    )
    keys = F.flatten(
        F.transform(
            domains,
            lambda domain: F.transform(
                prefixes, lambda prefix: F.concat(domain, prefix)
            ),
        )
    )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit_mask = might_contain(
                bloom_filter.value, batch["hashes"].flatten().to_numpy()
            )
            hit_counts = np.bincount(
                batch["hashes"].value_parent_indices().to_numpy()[hit_mask],
                minlength=len(batch),
            )
            candidate_keys = to_list_array(
                batch["keys"].flatten().filter(hit_mask), hit_counts
            )
            yield append_columns(
                batch.drop_columns(["keys", "hashes"]), possible=candidate_keys
            )

    return (
        places.withColumn("keys", keys)
        .withColumn("hashes", F.transform("keys", lambda key: F.xxhash64(key)))
        .mapInArrow(
            probe_filter,
            f"{places.schema.toNullable().toDDL()}, possible array<string>",
        )
        .withColumn("row", F.monotonically_increasing_id())
    )


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    return tuple(
        rules.agg(F.collect_set("labels"), F.collect_set("path_length")).first()
    )


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _host_suffix(host: Column, num_labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -num_labels)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the default rules to each page's URL. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_table(spark, source_dir, "pages"), create_rule_table(spark, DEFAULT_RULES)
    )
