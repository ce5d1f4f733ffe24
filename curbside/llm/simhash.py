"""Near-duplicate detection with SimHash, using exact tiled comparison of fingerprints.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. The distinct fingerprints are grouped
into tiles that each share one popcount. Hamming distances between two tiles are computed by XOR and bit count.
Tile pairs whose popcounts differ by more than the radius cannot contain a match and are pruned.

Pruning by popcount alone would leave a third of all pairs to compare, so tiles are built within shards. Two
matching fingerprints agree on at least one of `radius + 1` disjoint bit fields, so sharding by each field
misses no matches. The field width grows with the corpus, which keeps the work per fingerprint roughly constant.

Texts are never truncated, empty input produces no rows, and other columns may have any name.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from curbside.llm.components import find_connected_components
from curbside.llm.frames import (
    compact_partitions,
    select_keyed_rows,
    select_keyed_texts,
    salted_join,
    materialize_compacted,
)
from curbside.llm.workers import Batches, map_batches, map_texts
from curbside.sources.scratch import materialize

BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: shingles have `shingle_words` words, and matches have a Hamming distance of at most `radius`.

    `tile_size` and `shard_size` are target fingerprint counts. They affect performance only, never the result.
    """

    shingle_words: int = 3
    radius: int = 2
    tile_size: int = 512
    shard_size: int = 16_384

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.tile_size, self.shard_size) < 1
            or not 0 <= self.radius < BITS
        ):
            raise ValueError(
                f"Sizes must be positive and the radius from 0 to {BITS - 1}"
            )


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with too few words is one shingle.
    """
    words = (text or "").encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for hashes in batched(
        map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED)),
        _SHINGLE_BATCH_SIZE,
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(
            -1, BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `fingerprint` and `component_id`, the smallest id in its connected component.

    Null, empty and blank texts have fingerprint zero and are matched as usual. Duplicate rows are preserved.
    Rows with null ids are matched too; `component_id` is null only if every id in the group is null.
    """
    fingerprints = _materialize_fingerprints(docs, settings, id_col, text_col)
    groups = _materialize_groups(fingerprints, settings)
    component_ids = groups.groupBy("root").agg(
        F.min("first.key.id").alias("component_id")
    )
    components = salted_join(
        groups, component_ids, "root", spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    labelled = salted_join(fingerprints, components, "fingerprint", spread_by="key")
    return compact_partitions(
        labelled.select(col("key.id").alias(id_col), "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    groups = _materialize_groups(
        _materialize_fingerprints(docs, settings, id_col, text_col), settings
    )
    keys_to_keep = groups.groupBy("root").agg(F.min("first")["key"].alias("key"))
    dedup_window = Window.partitionBy("key").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = (
        select_keyed_rows(docs, id_col, text_col)
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
    )
    return deduplicated.join(keys_to_keep, "key", "left_semi").select("row.*")


def link_fingerprints(
    distinct_fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return edges `(a, b)` that form the same connected components as all `fingerprint` pairs within the radius."""
    assignments = _assign_cells(distinct_fingerprints, settings)
    n_slices = ceil(count("*") / settings.tile_size).alias("slices")
    cells = materialize_compacted(
        assignments.groupBy("cell").agg(n_slices), "simhash-cells"
    )
    tiles = materialize_compacted(
        salted_join(assignments, cells, "cell", spread_by="fingerprint")
        .groupBy("cell", pmod(xxhash64("fingerprint"), "slices").alias("slice"))
        .agg(collect_list("fingerprint").alias("tile")),
        "simhash-tiles",
    )
    compare = partial(_compare_tiles, radius=settings.radius)
    return map_batches(
        _build_tile_pairs(tiles, cells, settings.radius), compare, "a long, b long"
    )


def _materialize_fingerprints(
    docs: DataFrame, settings: SimHashConfig, id_col: str, text_col: str
) -> DataFrame:
    fingerprints = map_texts(
        select_keyed_texts(docs, id_col, text_col),
        lambda texts: ((fingerprint(text, settings.shingle_words),) for text in texts),
        "fingerprint long",
    )
    return materialize(fingerprints, "simhash-fingerprints")


def _materialize_groups(fingerprints: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Materialize each distinct `fingerprint` with its first document and the `root` fingerprint of its group."""
    first_doc = F.min(struct(col("key.id").isNull().alias("unnamed"), "key")).alias(
        "first"
    )
    distinct_fingerprints = materialize_compacted(
        fingerprints.groupBy("fingerprint").agg(first_doc), "simhash-distinct"
    )
    roots = find_connected_components(
        link_fingerprints(distinct_fingerprints, settings)
    ).withColumnRenamed("node", "fingerprint")
    groups = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return materialize_compacted(groups, "simhash-groups")


def _assign_cells(
    distinct_fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Assign each fingerprint to one `cell` per bit field, keyed by field, field value and fingerprint popcount."""
    n_fields = settings.radius + 1
    width = min(
        math.ceil(
            math.log2(max(distinct_fingerprints.count() / settings.shard_size, 2))
        ),
        BITS // n_fields,
    )
    values = [
        shiftrightunsigned("fingerprint", field * width).bitwiseAND(2**width - 1)
        for field in range(n_fields)
    ]
    sharded = distinct_fingerprints.select(
        "fingerprint", posexplode(array(*values)).alias("field", "value")
    )
    cell = struct("field", "value", bit_count("fingerprint").alias("population"))
    return sharded.select(cell.alias("cell"), "fingerprint")


def _build_tile_pairs(tiles: DataFrame, cells: DataFrame, radius: int) -> DataFrame:
    """Pair each tile (`guest`) with itself and the later tiles in its shard that have up to `radius` more set bits."""
    probes = tiles.withColumn("more", explode(sequence(lit(0), lit(radius)))).select(
        col("cell")
        .withField("population", col("cell.population") + col("more"))
        .alias("cell"),
        when(col("more") == 0, col("slice")).otherwise(0).alias("from_slice"),
        col("tile").alias("guest"),
    )
    target_slices = explode(sequence("from_slice", col("slices") - 1)).alias("slice")
    keyed_probes = probes.join(cells, "cell").select("cell", target_slices, "guest")
    return keyed_probes.join(tiles, ["cell", "slice"]).select("guest", "tile")


def _compare_tiles(batches: Batches, radius: int) -> Batches:
    """Compare tile pairs by exact Hamming distance, and emit only a spanning forest of each batch's matches."""
    for batch in batches:
        forest = _UnionFind()
        for probe, tile in zip(batch["guest"], batch["tile"], strict=True):
            left = probe.values.to_numpy()
            right = tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            for a, b in zip(left[rows].tolist(), right[columns].tolist(), strict=True):
                forest.link(a, b)
        nodes = list(forest.parents)
        roots = [forest.root(node) for node in nodes]
        yield pa.record_batch(
            [pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["a", "b"]
        )


class _UnionFind:
    """Disjoint sets, each rooted at its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (parent := self.parents.get(node, node)) != node:
            grandparent = self.parents[node] = self.parents.get(parent, parent)
            node = grandparent
        return node

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parents[max(a, b)] = min(a, b)
