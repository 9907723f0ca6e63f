"""Licence detection by canonical digest lookup.

Text is normalised broadly following the SPDX matching guidelines, ignoring case, punctuation, whitespace, list
numbering, copyright lines and spelling variants. The digest of the full text is then hash-joined to the digests of
known licences. Each paragraph and line is looked up in the same way to detect headers and notices in longer documents.
Matching is exact after normalisation: changing a single word of a licence prevents a match.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    broadcast_if_small,
    read_table,
    create_lookup_table,
    whole_text,
)
from tallyhouse.llm.known_licenses import (
    CATEGORIES,
    LONG_LICENSE_DIGESTS,
    load_standard_licenses,
)
from tallyhouse.storage.scratch import materialize

OTHER_CATEGORY = "other"

# Maps variant spellings of word stems to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Match a copyright statement (up to any "all rights reserved") or a bullet at line start, after any comment markers.
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*+(?:copyright|\d{4})).*?(?=all rights reserved|$)"
_BULLET = r"\(?(?:\d{1,2}|[a-z])[.)][ \t]"
_LINE_PREFIX = rf"\n[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT}|{_BULLET})"
_PUNCTUATION = r"[^\p{L}\p{N}\n&]+"
_RIGHTS_RESERVED_LINE = "\nallrightsreserved\n"


def scan_licenses(
    documents: DataFrame,
    known_licenses: DataFrame,
    digests: Iterable[tuple[str, str]] = LONG_LICENSE_DIGESTS,
) -> DataFrame:
    """Match documents against the `(license, text)` rows of `known_licenses`.

    Returns `(doc_id, digest, whole_text, license, category, licenses)` for each row. `digest` is the SHA-256 of the
    canonical text, and `whole_text` is true if it matches a known licence. `licenses` lists the full-text matches,
    falling back to paragraph and line matches. `license` is the most restrictive match, with ties broken
    alphabetically; it and `category` are null if nothing matches. `digests` supplies additional `(license, digest)`
    pairs, such as manually reviewed results of an earlier scan.

    Null or empty text gets the digest of the empty string and matches nothing. Rows with null or duplicate ids each get
    their own result. Known licences with no name or no words are ignored. Empty input produces an empty result.
    """
    lines = F.col("lines")
    passages = F.concat(
        F.transform(F.split(lines, "\n\n"), _join_lines), F.split(lines, "\n")
    )
    # The first digest covers the full text. Its row is always retained so that unmatched documents stay in the output.
    doc_digests = (
        documents.select("doc_id", normalize_lines(whole_text()).alias("lines"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            _digest(_canonical_text(lines)).alias("digest"),
            lines,
        )
        .select(
            "row",
            "doc_id",
            F.posexplode_outer(_with_passage_digests(F.col("digest"), passages)),
        )
        .selectExpr("row", "doc_id", "pos = 0 AS entire", "col AS unit")
    )
    digest_lookup = broadcast_if_small(_build_digest_lookup(known_licenses, digests))
    # Materialise the matches so the generated row ids are stable before they are used as join keys.
    matches = materialize(
        doc_digests.join(digest_lookup, "unit", "left").filter(
            "entire OR named IS NOT NULL"
        )
    )
    passage_matches = (
        matches.filter("NOT entire")
        .groupBy("row")
        .agg(F.flatten(F.collect_set("named")).alias("in_text"))
    )
    result = (
        matches.filter("entire")
        .join(passage_matches, "row", "left")
        .selectExpr("*", "unit AS digest", "named IS NOT NULL AS whole_text")
        .withColumn(
            "licenses",
            F.expr("array_sort(array_distinct(coalesce(named, in_text, array())))"),
        )
        .withColumn(
            "strictest", F.array_min(F.transform("licenses", _license_sort_key))
        )
    )
    return result.select(
        "doc_id",
        "digest",
        "whole_text",
        "strictest.license",
        "strictest.category",
        "licenses",
    )


def normalize_lines(text: Column) -> Column:
    """Reduce each line to lowercase alphanumerics with canonical spelling, and wrap the result in newlines."""
    padded = F.concat(F.lit("\n"), F.lower(text), F.lit("\n"))
    stripped = F.regexp_replace(padded, f"(?m){_LINE_PREFIX}", "\n")
    cleaned = F.regexp_replace(F.replace(stripped, F.lit(" ")), _PUNCTUATION, "")
    replacements = (
        (F.lit(variant), F.lit(canonical))
        for variant, canonical in EQUIVALENT_SPELLINGS.items()
    )
    return reduce(lambda acc, pair: F.replace(acc, *pair), replacements, cleaned)


def _canonical_text(lines: Column) -> Column:
    """Join normalised lines, dropping "all rights reserved" as part of the copyright unless it is the only content."""
    body = _join_lines(F.replace(lines, F.lit(_RIGHTS_RESERVED_LINE), F.lit("\n")))
    return F.when(body != "", body).otherwise(_join_lines(lines))


def _join_lines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def _with_passage_digests(digest: Column, passages: Column) -> Column:
    return F.array_prepend(
        F.transform(F.array_except(passages, F.array(F.lit(""))), _digest), digest
    )


def _build_digest_lookup(
    known_licenses: DataFrame, digests: Iterable[tuple[str, str]]
) -> DataFrame:
    digest_lookup = (
        known_licenses.select("license", normalize_lines(whole_text()).alias("lines"))
        .select("license", _digest(_canonical_text(F.col("lines"))).alias("unit"))
        .union(
            create_lookup_table(
                known_licenses.sparkSession, digests, "license string, unit string"
            )
        )
        .groupBy("unit")
        .agg(F.collect_set("license").alias("named"))
    )
    return materialize(digest_lookup).filter(
        (F.size("named") > 0) & (F.col("unit") != _digest(F.lit("")))
    )


def _license_sort_key(license_id: Column) -> Column:
    """Build a `(rank, license, category)` struct that sorts unknown categories first, then most to least restrictive."""
    sort_key = F.struct(
        F.lit(-1).alias("rank"),
        license_id.alias("license"),
        F.lit(OTHER_CATEGORY).alias("category"),
    )
    for rank, (category, prefix_pattern) in reversed(
        list(enumerate(CATEGORIES.items()))
    ):
        entry = F.struct(
            F.lit(rank).alias("rank"),
            license_id.alias("license"),
            F.lit(category).alias("category"),
        )
        sort_key = F.when(license_id.rlike(f"^(?:{prefix_pattern})"), entry).otherwise(
            sort_key
        )
    return sort_key


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan each document for standard licence texts and notices."""
    return scan_licenses(
        read_table(spark, source_dir, "documents"), load_standard_licenses(spark)
    )
