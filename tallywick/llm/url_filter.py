"""URL allowlist and blocklist filtering without joining pages to the lists.

Each URL is expanded into the few candidate list entries that could match it. A Bloom filter cascade
built over all candidates gives exact membership, so rules are applied in one pass with no shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.llm.bloom_cascade import build_cascade
from tallywick.llm.columns import null_to_empty, unpack_row, pack_row

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_DOMAIN_VERDICT = "domain"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_domains: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and a ``verdict`` to rows with a ``url``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches URLs on
    its host or any subdomain whose path starts with the rule's path. The longest rule takes
    precedence; ties go to the longer host, then to block. A URL with no matching rule is blocked if
    it is on a ``host`` in ``blocked_domains`` or one of its subdomains, and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows get the same
    verdict. List entries with a null field or an unknown verdict are ignored.
    """
    entries = rules.select("verdict", "host", "path").filter(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    if blocked_domains is not None:
        entries = entries.union(
            blocked_domains.select(F.lit(_DOMAIN_VERDICT), "host", F.lit(""))
        )
    entries = entries.dropna().withColumn("host", _ascii_lower("host"))
    host_depth = F.size(F.split("host", r"\."))
    shape = F.struct(
        "verdict", host_depth.alias("depth"), F.length("path").alias("length")
    )
    shapes_json = entries.agg(F.to_json(F.sort_array(F.collect_set(shape)))).first()[0]

    parsed = pages.select(
        pack_row(), url_host("url").alias("host"), url_path("url").alias("path")
    )
    candidates = _candidate_entries(shapes_json)
    cascade = build_cascade(
        entries.select(
            _entry_join_key(F.struct("verdict", "host", "path")).alias("key")
        ),
        parsed.select(F.explode(F.transform(candidates, _entry_join_key)).alias("key")),
    )
    matches = F.filter(
        candidates, lambda entry: cascade.contains(_entry_join_key(entry))
    )
    best_match = F.col("best")
    return unpack_row(
        parsed.withColumn("best", F.array_max(F.transform(matches, _entry_precedence))),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.when(best_match["is_rule"], best_match["text"]),
        verdict=F.when(
            best_match["verdict"].isin(BLOCK, _DOMAIN_VERDICT), BLOCK
        ).otherwise(ALLOW),
    )


def _candidate_entries(shapes_json: str) -> Column:
    """Build the entry that would match the URL for each (verdict, host depth, path length)."""
    return F.transform(
        F.from_json(
            F.lit(shapes_json),
            "array<struct<verdict: string, depth: int, length: int>>",
        ),
        lambda shape: F.struct(
            shape["verdict"].alias("verdict"),
            F.call_function(
                "substring_index", F.col("host"), F.lit("."), -shape["depth"]
            ).alias("host"),
            F.left("path", shape["length"]).alias("path"),
        ),
    )


def _entry_join_key(entry: Column) -> Column:
    return F.concat_ws("#", entry["verdict"], entry["host"], entry["path"])


def _entry_precedence(entry: Column) -> Column:
    rule_text = F.concat(entry["host"], entry["path"])
    return F.struct(
        (entry["verdict"] != _DOMAIN_VERDICT).alias("is_rule"),
        F.length(rule_text).alias("length"),
        F.length(entry["host"]).alias("host_length"),
        entry["verdict"].alias("verdict"),
        rule_text.alias("text"),
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
