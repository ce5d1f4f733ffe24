"""Evaluate URLs against allowlists and blocklists of any size using a sort-merge range join.

A URL's sort key is its host with the labels reversed, followed by its path: `org.example.www./en/1`. Each rule
is a key prefix, so it defines an interval in sort order, and any two intervals are either disjoint or nested.
Keys and rules are range-partitioned on the same bounds and sorted together. A single sweep over each range
maintains a stack of open intervals, with the longest matching prefix on top.

A host-only rule such as `org.example.` covers all its subdomains in one interval. A rule with a path does not,
so each URL also emits probe keys for its parent domains, at the depths where path rules exist.

Nothing is broadcast. Range bounds come from a sample of the keys, so skewed hosts span multiple ranges.
URLs are matched without truncation, ids may be null, empty input produces empty output, and other columns
may have any name.
"""

from bisect import bisect_right
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    make_valid_utf8,
    pandas_udf,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    translate,
)

from curbside.execution import collect_bounded
from curbside.llm.frames import (
    bounded_sample,
    compact_partitions,
    select_keyed_rows,
    select_keyed_texts,
    get_shuffle_partitions,
    materialize_compacted,
)
from curbside.llm.workers import Batches, map_batches
from curbside.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_MAX_HOST_LABELS = 127
_RANGES_PER_PARTITION = 5
_SAMPLED_KEYS_PER_RANGE = 10
_MAX_BOUND_LENGTH = 2_048


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the `host`, `path`, best matching `rule` and `verdict` for each row.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest combined host and path takes precedence, with ties going to
    the longer host. For duplicate rules, block overrides allow. Rules without a host or verdict are ignored,
    and a null path is treated as empty. If no rule matches, `rule` is null and the verdict is `default`.

    The host is the text between the first `://` and the next `/`, `?` or `#`, ASCII-lowercased. The path ends
    at `?` or `#`. Both are empty if the URL is null or has no `://`. Duplicate rows are preserved.
    """
    urls = materialize(
        _parse_urls(select_keyed_texts(pages, id_col, url_col)), "parsed-urls"
    )
    return compact_partitions(
        urls.join(_find_best_matching_rules(urls, rules), "key", "left")
    ).select(
        col("key.id").alias(id_col),
        "host",
        "path",
        col("rule.name").alias("rule"),
        _verdict(default),
    )


def filter_allowed_pages(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the rows that `evaluate_url_rules` allows."""
    best_rules = _find_best_matching_rules(
        _parse_urls(select_keyed_texts(pages, id_col, url_col)), rules
    )
    pages_with_rules = select_keyed_rows(pages, id_col, url_col).join(
        best_rules, "key", "left"
    )
    return pages_with_rules.where(_verdict(default) == ALLOW).select("row.*")


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` per matched `key`. The result scales with the page count, so it is never broadcast."""
    intervals = materialize_compacted(_build_rule_intervals(rules), "url-rules")
    matches = _range_join(
        materialize_compacted(_build_probes(urls.distinct(), intervals), "url-probes"),
        intervals,
    )
    return materialize_compacted(
        matches.groupBy("key").agg(F.max("rule").alias("rule")), "url-verdicts"
    ).hint("merge")


def _verdict(default: str) -> Column:
    return coalesce("rule.verdict", lit(default)).alias("verdict")


def _parse_urls(urls: DataFrame) -> DataFrame:
    def extract_group(index: int) -> Column:
        return regexp_extract(
            make_valid_utf8(coalesce("text", lit(""))), "://([^/?#]*)([^?#]*)", index
        )

    return urls.select(
        "key",
        _ascii_lower(extract_group(1)).alias("host"),
        extract_group(2).alias("path"),
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each valid rule's interval start `position` and a `rule` struct that sorts by precedence."""
    host, path = col("host"), col("path")
    valid_rules = (
        rules.select(
            _ascii_lower(host).alias("host"),
            coalesce(path, lit("")).alias("path"),
            "verdict",
        )
        .where(
            host.rlike(r"\A[^/?#]+\z")
            & path.rlike(r"\A(/[^?#]*)?\z")
            & col("verdict").isNotNull()
        )
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    name = concat(host, path)
    depth = size(_reversed_host_labels(host))
    return valid_rules.select(
        _build_sort_key(_reversed_host_labels(host), path).alias("position"),
        struct(
            length(name).alias("length"),
            depth.alias("depth"),
            name.alias("name"),
            "verdict",
        ).alias("rule"),
        (path != "").alias("has_path"),
    )


def _build_probes(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build the probe keys used to look up rules for each URL.

    Keys are salted with `#` and a hash. No rule can match the salt, and it spreads identical keys across ranges.
    """
    path_rule_depths = intervals.where("has_path").select("rule.depth").distinct()
    depths = [
        row.depth
        for row in collect_bounded(
            path_rule_depths, "depths of rule hosts", _MAX_HOST_LABELS
        )
    ]
    labels = _reversed_host_labels(col("host"))
    parent_depths = F.filter(
        lit(depths).cast("array<int>"), lambda depth: depth < size(labels)
    )
    position = _build_sort_key(F.slice(labels, 1, col("depth")), col("path"))
    return urls.withColumn(
        "depth", explode(array_append(parent_depths, size(labels)))
    ).select("key", concat(position, lit("#"), F.hex(F.hash("key"))).alias("position"))


def _range_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Inner-join each probe to its longest-prefix `rule`. Rules are replicated to every range they overlap."""
    bounds = _compute_range_bounds(
        probes.select("position").union(intervals.select("position"))
    )

    @pandas_udf("int")
    def first_range(prefixes: pd.Series) -> pd.Series:
        return prefixes.map(lambda prefix: bisect_right(bounds, prefix))

    @pandas_udf("int")
    def last_range(prefixes: pd.Series) -> pd.Series:
        return prefixes.map(
            lambda prefix: bisect_right(
                bounds, prefix, key=lambda bound: bound[: len(prefix)]
            )
        )

    overlapping_range = explode(
        sequence(first_range("position"), last_range("position"))
    )
    events = probes.withColumn("range", first_range("position")).unionByName(
        intervals.select("position", "rule", overlapping_range.alias("range")),
        allowMissingColumns=True,
    )
    sorted_events = events.repartition("range").sortWithinPartitions(
        "range", "position"
    )
    return map_batches(
        sorted_events, _sweep_intervals, sorted_events.select("key", "rule").schema
    )


def _compute_range_bounds(positions: DataFrame) -> Sequence[str]:
    """Sample bounds for a few balanced ranges per shuffle partition. The bounds do not affect the join result."""
    sample_size = (
        get_shuffle_partitions(positions)
        * _RANGES_PER_PARTITION
        * _SAMPLED_KEYS_PER_RANGE
    )
    sample = bounded_sample(positions, "position", sample_size, positions.count())
    keys = sorted(
        row[0]
        for row in sample.select(substring("position", 1, _MAX_BOUND_LENGTH)).collect()
    )
    return keys[_SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE]


def _sweep_intervals(batches: Batches) -> Batches:
    """Match probes to rules in one sorted pass, keeping a stack of the rules that prefix the current position."""
    stack: list[tuple[int, str, dict]] = []
    for batch in batches:
        matches = []
        for range_id, position, rule in zip(
            *(batch[name].to_pylist() for name in ("range", "position", "rule"))
        ):
            while stack and (
                stack[-1][0] != range_id or not position.startswith(stack[-1][1])
            ):
                stack.pop()
            matches.append(stack[-1][2] if stack and rule is None else None)
            if rule is not None:
                stack.append((range_id, position, rule))
        rule_array = pa.array(matches, batch["rule"].type)
        yield pa.record_batch({"key": batch["key"], "rule": rule_array}).filter(
            rule_array.is_valid()
        )


def _reversed_host_labels(host: Column) -> Column:
    return reverse(split(host, r"\."))


def _build_sort_key(labels: Column, path: Column) -> Column:
    return concat(array_join(labels, "."), lit("."), path)


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
