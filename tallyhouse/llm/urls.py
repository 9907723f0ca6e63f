"""Parsing and normalization of URL hosts and paths."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return `(page_id, host, path)` for each `url`, with no normalization beyond ASCII-lowercasing the host."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
    )


def normalize_urls(pages: DataFrame) -> DataFrame:
    """Parse URLs like `parse_urls`, mapping equivalent URLs to one canonical form.

    Tabs, line breaks and surrounding spaces are removed, and backslashes become slashes. The username, port and
    leading or trailing dots are stripped from the host. Percent escapes are decoded once. Empty, `.` and `..` segments
    are resolved, and a host without a path gets `/`.
    """
    url = F.trim(F.translate(F.col("url").cast("string"), "\\\t\r\n", "/"))
    decoded = parse_urls(pages.select("page_id", url.alias("url"))).select(
        "page_id",
        normalize_host(F.col("host")).alias("host"),
        percent_decode(F.col("path")).alias("path"),
    )
    return decoded.withColumn(
        "path",
        F.when(F.col("host") != "", _normalize_path(F.col("path"))).otherwise(""),
    )


def normalize_host(authority: Column) -> Column:
    """Extract the normalized hostname from a URL authority (the part between `://` and the path)."""
    return F.btrim(
        ascii_lower(percent_decode(F.regexp_replace(authority, r"(?s)^.*@|:\d*$", ""))),
        F.lit("."),
    )


def percent_decode(text: Column) -> Column:
    """Decode percent escapes as UTF-8, preserving `+` and any `%` that does not start a valid escape."""
    escaped = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_path(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    is_directory = F.substring_index(path, "/", -1).isin("", ".", "..")
    return F.concat(
        F.aggregate(F.split(path, "/"), F.lit(""), resolve_segment),
        F.when(is_directory, "/").otherwise(""),
    )
