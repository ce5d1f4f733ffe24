"""Detect personal data (PII) by bootstrapping context patterns from well-formed identifiers.

Well-formed email addresses, IP addresses, card numbers and phone numbers are the seeds. Lexical patterns are
extracted from the words around each identifier-like string (an instance), forming a bipartite graph of patterns
and instances. In each iteration, a pattern is trusted if most of its distinct instances share a known PII type,
and that type is propagated to its other instances. For example, "call me on" is learned from international
numbers and then matches local ones, whose other contexts are scored next. Confidence decays with each hop from
the seeds, which limits semantic drift. An instance that fails a type's validation, such as an order number that
resembles a card number, is a negative example: it lowers its patterns' confidence and is never assigned that type.

The texts are scanned once. The graph stores only hashes, so no personal data is written to scratch storage. It is
scored with joins and aggregations; neither patterns nor identifiers are collected or broadcast.

Null and empty texts have no spans. Duplicate rows get the same spans and add no edges to the graph.
Texts are scanned in full, IDs may be null, empty input produces empty output, and other columns may
have any name.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    make_valid_utf8,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
)
from xxhash import xxh3_128_digest

from curbside.llm.frames import (
    compact_partitions,
    select_keyed_rows,
    select_keyed_texts,
    salted_join,
    materialize_compacted,
)
from curbside.llm.identifiers import (
    PII_TYPES,
    extract_context_patterns,
    find_candidate_spans,
    get_failed_validation_type,
    find_well_formed_spans,
)
from curbside.llm.workers import map_texts
from curbside.sources.scratch import materialize

_MENTIONS_SCHEMA = """mentions array<struct<
    kind: string, start: int, end: int, instance: binary, refuted: string, patterns: array<binary>>>"""


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for pattern bootstrapping.

    A trusted pattern needs at least `min_support` known instances of one type and a confidence of at least
    `min_confidence`. Its confidence is the sum of those instances' confidences divided by (n + 1), where n counts
    all its distinct instances. `iterations` is the maximum number of hops from a seed.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    iterations: int = 3


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's PII `spans`, sorted by start offset and type.

    Each span has a `kind`, `start` and `end` offsets in code points, a `confidence`, and a `well_formed` flag that
    is false for spans inferred from context. Inferred spans never overlap other spans.
    """
    return _detect_spans(select_keyed_texts(docs, id_col, text_col), settings).select(
        col("key.id").alias(id_col), "spans"
    )


def redact_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each PII span with a placeholder for its type, such as `[EMAIL]`. Overlapping spans are merged."""
    spans_df = _detect_spans(select_keyed_texts(docs, id_col, text_col), settings)
    non_empty_spans_df = materialize_compacted(
        spans_df.where(size("spans") > 0).distinct(), "personal-spans"
    )
    redacted_text = pandas_udf(_redact_batch, "string")(
        make_valid_utf8(col("row")[text_col]), "spans"
    )
    joined_df = select_keyed_rows(docs, id_col, text_col).join(
        non_empty_spans_df, "key", "left"
    )
    return joined_df.select(
        col("row").withField(text_col, redacted_text).alias("row")
    ).select("row.*")


def _detect_spans(texts: DataFrame, settings: BootstrapConfig) -> DataFrame:
    scanned_df = map_texts(
        texts,
        lambda chunk: ((list(_extract_mentions(text or "")),) for text in chunk),
        _MENTIONS_SCHEMA,
    )
    scanned_df = materialize(scanned_df, "identifier-mentions")
    mentions_df = scanned_df.select("key", inline("mentions"))
    candidates_df = mentions_df.where(col("kind").isNull()).select(
        "key", "start", "end", "instance"
    )
    matched_df = salted_join(
        candidates_df,
        _bootstrap_instances(mentions_df, settings),
        "instance",
        spread_by="key",
    )
    inferred_span = _build_sortable_span(
        struct("kind", "start", "end"), col("confidence"), well_formed=False
    )
    inferred_df = materialize_compacted(
        matched_df.groupBy("key").agg(collect_set(inferred_span).alias("discovered")),
        "discovered-spans",
    )

    seeds = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    seed_spans = transform(
        seeds, lambda seed: _build_sortable_span(seed, lit(1.0), well_formed=True)
    )
    sorted_spans = sort_array(concat(seed_spans, coalesce("discovered", array())))
    return compact_partitions(scanned_df.join(inferred_df, "key", "left")).select(
        "key", sorted_spans["span"].alias("spans")
    )


def _extract_mentions(text: str) -> Iterator[tuple]:
    seeds = find_well_formed_spans(text)
    for span in (*seeds, *find_candidate_spans(text, seeds)):
        pattern_hashes = [
            xxh3_128_digest(pattern.encode())
            for pattern in extract_context_patterns(text, span)
        ]
        span_text = text[span.start : span.end]
        yield *span, xxh3_128_digest(span_text.encode()), get_failed_validation_type(
            span_text
        ), pattern_hashes


def _bootstrap_instances(
    mentions_df: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the `kind` and `confidence` of the seeds and of all instances labelled by trusted patterns.

    Each instance keeps its initial confidence to prevent a feedback loop between it and its patterns.
    """
    contexts_df = mentions_df.select(
        "instance", "refuted", explode("patterns").alias("pattern")
    )
    edges_df = materialize_compacted(contexts_df.distinct(), "pattern-graph")
    seeds_df = mentions_df.where(col("kind").isNotNull()).withColumn(
        "confidence", lit(1.0)
    )
    labelled_df = materialize_compacted(
        _select_most_confident_type(seeds_df), "seed-instances"
    )
    for _ in range(settings.iterations):
        patterns_df = materialize_compacted(
            _select_trusted_patterns(edges_df, labelled_df, settings),
            "trusted-patterns",
        )
        candidate_labels_df = salted_join(
            edges_df, patterns_df, "pattern", spread_by="instance"
        )
        best_labels_df = _select_most_confident_type(
            candidate_labels_df.where(~col("kind").eqNullSafe(col("refuted")))
        )
        new_instances_df = materialize_compacted(
            best_labels_df.join(labelled_df, "instance", "left_anti"), "found-instances"
        )
        if new_instances_df.isEmpty():
            break
        labelled_df = labelled_df.unionByName(new_instances_df)
    return labelled_df


def _select_trusted_patterns(
    edges_df: DataFrame, labelled_df: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    type_stats_df = (
        salted_join(edges_df, labelled_df, "instance", spread_by="pattern", how="left")
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("evidence"), count("*").alias("support"))
    )
    scored_df = type_stats_df.groupBy("pattern").agg(
        F.max(struct("evidence", "kind", "support")).alias("best"),
        F.sum("support").alias("instances"),
    )
    # Round so that floating-point summation order cannot change the result for a pattern at the threshold.
    confidence = F.round(col("best.evidence") / (col("instances") + 1), 9)
    is_trusted = (col("best.support") >= settings.min_support) & (
        confidence >= settings.min_confidence
    )
    return scored_df.where(is_trusted).select(
        "pattern", "best.kind", confidence.alias("confidence")
    )


def _select_most_confident_type(candidate_labels_df: DataFrame) -> DataFrame:
    """Select the highest-confidence type for each instance. Ties resolve to the last type in alphabetical order."""
    best_label = F.max(struct("confidence", "kind")).alias("best")
    return (
        candidate_labels_df.groupBy("instance")
        .agg(best_label)
        .select("instance", "best.*")
    )


def _build_sortable_span(
    mention: Column, confidence: Column, well_formed: bool
) -> Column:
    """Build a struct of the sort keys (`start`, `rank`) followed by the `span`."""
    span_fields = [mention[name].alias(name) for name in ("kind", "start", "end")]
    span = struct(
        *span_fields,
        confidence.alias("confidence"),
        lit(well_formed).alias("well_formed"),
    )
    rank = array_position(lit(list(PII_TYPES)), mention["kind"])
    return struct(
        mention["start"].alias("start"), rank.alias("rank"), span.alias("span")
    )


def _redact_batch(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series(list(map(_redact, texts, spans)), dtype=object)


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if spans is None:
        return text
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
