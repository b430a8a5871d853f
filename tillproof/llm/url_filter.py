"""URL filtering against allowlists and blocklists of any size, using only built-in Spark functions.

Reversing a host's labels makes it a prefix of all its subdomains: ``net.example.`` is a prefix of
``net.example.blog.``. One range join matches each URL to the rule hosts that cover it, and a second
matches its path against the path prefixes of those hosts' rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from tillproof.functions.text import named
from tillproof.llm.batches import text_or_empty
from tillproof.llm.prefix_join import join_prefixes
from tillproof.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII lower-cased. The
    path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match (host plus path) takes
    precedence, with ties going to the longer host. If no rule matches, ``rule`` is null and the verdict
    is ``default``. Duplicate rules with conflicting verdicts resolve to block, a null path is treated
    as empty, and rules with a null host or an unknown verdict are ignored. Pages with null or
    duplicate ids are evaluated normally.
    """
    url = text_or_empty(url_column)
    urls = pages.select(
        monotonically_increasing_id().alias("row"),
        named(id_column).alias("page_id"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    urls = materialize(urls)
    rules = materialize(_deduplicate_rules(rules))

    rule_hosts = rules.select(
        _host_key("host").alias("prefix"), col("host").alias("value")
    ).distinct()
    host_matches = join_prefixes(urls.withColumn("key", _host_key("host")), rule_hosts)
    url_host_pairs = materialize(
        host_matches.select(*urls.columns, explode_outer("stack").alias("rule_host"))
    )

    rule_text = concat("host", "path")
    precedence = struct(
        length(rule_text).alias("length"),
        length("host").alias("host"),
        rule_text.alias("rule"),
        "verdict",
    )
    rule_paths = rules.select(
        _path_key("host").alias("prefix"), precedence.alias("value")
    )
    path_matches = join_prefixes(
        url_host_pairs.withColumn("key", _path_key("rule_host")), rule_paths
    )

    best_matches = path_matches.groupBy(*urls.columns).agg(
        F.max(try_element_at("stack", lit(-1))).alias("winner")
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return best_matches.select("page_id", "host", "path", "winner.rule", verdict)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    grouped_rules = valid_rules.groupBy(
        _lower_ascii(col("host")).alias("host"), text_or_empty("path").alias("path")
    )
    return grouped_rules.agg(
        when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _host_key(host_column: str) -> Column:
    return concat(array_join(reverse(split(host_column, r"\.")), "."), lit("."))


def _path_key(host_column: str) -> Column:
    """Build the ``host#path`` join key. Hosts never contain '#'; URLs with no matching rule host get an empty key."""
    return coalesce(concat(host_column, lit("#"), "path"), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
