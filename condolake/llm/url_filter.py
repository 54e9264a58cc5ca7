"""Allow or block pages using URL rules and a blocklist.

Rules and blocklisted URLs are combined into one lookup table, indexed by a blocked Bloom filter.
Each page probes the filter with its canonical URL and every host and path prefix that a rule
could match. Pages without a hit are allowed immediately. Candidate matches are hash-joined with
the lookup table to remove false positives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from condolake.llm.bloom import DEFAULT_MAX_BYTES, BloomFilter
from condolake.llm.rows import pack_rows, unpack_rows
from condolake.operators.skew import skew_aware_join
from condolake.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|\z)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strip the scheme, user info, ``www.``, default port, trailing slashes, fragment and
    tracking parameters, and sort the remaining query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"^([^@]*@)?(www\.)?|\.?(:(80|443))?\z", ""
    )
    path = rtrim(extract_path(url), lit("/"))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_filter_bytes: int = DEFAULT_MAX_BYTES,
) -> DataFrame:
    """Annotate each page with the ``host`` and ``path`` of its ``url`` and an allow/block verdict.

    A rule matches its host and all subdomains when its path is a prefix of the page's. ``rule``
    is the longest match, formatted as host plus path; block rules win ties. ``listed`` is true
    if the canonical URL is blocklisted. ``verdict`` comes from the matching rule; if there is
    none, it is ``block`` for blocklisted pages and ``allow`` otherwise.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Duplicate
    pages are preserved; duplicate entries and entries without a host are ignored.

    Args:
        rules: ``host``, ``path`` (null matches any) and ``verdict`` (all but ``allow`` block).
        blocked_urls: Blocklist of ``url`` values, canonical or not. Like ``rules``, any size.
        max_filter_bytes: Maximum size of the broadcast Bloom filter. Does not affect the result.
    """
    rules = rules.filter(col("host") != "").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        when(col("verdict") == ALLOW, ALLOW).otherwise(BLOCK).alias("verdict"),
    )
    entries = materialize(_entries(rules, blocked_urls))
    bloom = BloomFilter.of(entries, struct("is_rule", "entry"), max_filter_bytes)

    url = col("url")
    probed_pages = materialize(
        pack_rows(pages, url=url, host=extract_host(url), path=extract_path(url))
        .withColumn("number", monotonically_increasing_id())
        .withColumn("keys", _lookup_keys(rules))
        .withColumn("keys", bloom.possible_members(col("keys")))
    )
    has_hit = F.size("keys") > 0
    candidates = probed_pages.filter(has_hit)
    verified_pages = skew_aware_join(
        candidates,
        _verify_candidate_matches(candidates, entries),
        ["url"],
        "left",
        spread_by=["number"],
    )
    is_blocklisted = coalesce("listed", lit(False))
    verdicts = verified_pages.unionByName(
        probed_pages.filter(~has_hit), allowMissingColumns=True
    ).withColumns(
        {
            "rule": col("best.entry"),
            "verdict": coalesce(
                "best.verdict", when(is_blocklisted, BLOCK).otherwise(ALLOW)
            ),
            "listed": is_blocklisted,
        }
    )
    return unpack_rows(verdicts, "host", "path", "rule", "verdict", "listed")


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _entry_key(is_rule: bool, entry: Column) -> Column:
    return struct(lit(is_rule).alias("is_rule"), entry.alias("entry"))


def _entries(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    entries = rules.select(
        _entry_key(True, concat("host", "path")).alias("key"), "verdict"
    )
    if blocked_urls is not None:
        blocklist_key = _entry_key(False, canonicalize_url(col("url")))
        entries = entries.union(blocked_urls.select(blocklist_key, lit(BLOCK)))
    return (
        entries.filter("key.entry IS NOT NULL")
        .groupBy("key.is_rule", "key.entry")
        .agg(F.max("verdict").alias("verdict"))
    )


def _lookup_keys(rules: DataFrame) -> Column:
    """Build a page's lookup keys, using only host depths and path lengths found in the rules."""
    label_counts, path_lengths = rules.agg(
        collect_set(F.size(split("host", r"\."))), collect_set(length("path"))
    ).first()

    def extract_substrings(
        sizes: list[int], function_name: str, *args: Column
    ) -> Column:
        sizes_col = lit(sizes).cast("array<int>")
        substrings = transform(
            sizes_col, lambda size: call_function(function_name, *args, size)
        )
        return array_distinct(substrings)

    hosts = extract_substrings(
        [-count for count in label_counts], "substring_index", col("host"), lit(".")
    )
    paths = extract_substrings(path_lengths, "left", col("path"))
    rule_keys = transform(
        hosts,
        lambda host: transform(
            paths, lambda path: _entry_key(True, concat(host, path))
        ),
    )
    return concat(
        flatten(rule_keys), array(_entry_key(False, canonicalize_url(col("url"))))
    )


def _verify_candidate_matches(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ``best`` rule and ``listed`` flag for each URL with a confirmed match."""
    candidate_keys = materialize(candidates.select("url", inline("keys")).distinct())
    matches = skew_aware_join(
        candidate_keys, entries, ["is_rule", "entry"], spread_by=["url"], hashed=True
    )
    precedence = struct(length("entry"), "verdict", "entry")
    return matches.groupBy("url").agg(
        F.max(when(col("is_rule"), precedence)).alias("best"),
        bool_or(~col("is_rule")).alias("listed"),
    )
