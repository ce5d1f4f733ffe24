"""Finding benchmark passages in training documents by spaced seeds, even where words were substituted.

A *seed* is the hash of the words that a fixed mask selects at some position. The masks are chosen so that
an overlap with the allowed substitutions always leaves one seed intact. Seeds of the corpus are joined to
those of the benchmark, and the words around each hit are compared, so the result is exact.

Seeds of the corpus are tested where they arise, against a Bloom filter of the benchmark's seeds. The filter
has a fixed greatest size and is all that is broadcast; a larger benchmark merely lets more seeds through to
the join. Everything on the executors is a native expression.

Words are runs of letters and digits, compared without case, ligatures and invisible joiners such as the soft
hyphen. Each Chinese character is a word of its own, as no spaces divide them. Null and empty texts, in either
table, overlap nothing. Repeated documents get the same result, and repeated items count once.
Texts of any length are searched whole, an empty table gives no rows, and other columns may have any name.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from curbside.llm.arrays import bind, merge_ranges, total_length, split_words
from curbside.llm.bloom import DEFAULT_SLOTS, BloomFilter
from curbside.llm.frames import (
    compact_partitions,
    select_keyed_rows,
    select_keyed_texts,
    salted_join,
    materialize_compacted,
)
from curbside.sources.scratch import materialize

_IDEOGRAPHS = r"\u3400-\u9FFF"
TOKEN_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_IDEOGRAPHS}]]]+|[{_IDEOGRAPHS}]"

# What typesetting leaves in words: the soft hyphen, characters of zero width, and the Latin ligatures.
_INVISIBLE_CHARS_PATTERN = r"[\u00AD\u200B-\u200D\u2060\uFEFF]"
_LIGATURES = {"ﬀ": "ff", "ﬁ": "fi", "ﬂ": "fl", "ﬃ": "ffi", "ﬄ": "ffl"}


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is `window` consecutive words of an item, of which at most `substitutions` differ.

    A shorter item must occur whole, with proportionally fewer substitutions; one of under `min_words`
    words is no evidence of a leak. In `masks`, 1 selects a word and 0 ignores it. Masks that could miss
    an overlap are refused. The Bloom filter has at most `filter_slots` rows of 64 bits.
    """

    masks: tuple[str, ...] = ("1111101", "1110111", "10011111")
    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    filter_slots: int = DEFAULT_SLOTS

    def __post_init__(self) -> None:
        for length in range(self.min_words, self.window + 1):
            for changed in combinations(
                range(length), self.substitutions * length // self.window
            ):
                if not self._has_intact_seed(length, changed):
                    raise ValueError(
                        f"The masks miss an overlap of {length} words with substitutions at {changed}"
                    )

    @property
    def reach(self) -> int:
        """How many words before a seed an overlap that contains it can begin."""
        return self.window - min(map(len, self.masks))

    def _has_intact_seed(self, length: int, changed: tuple[int, ...]) -> bool:
        return any(
            all(start + offset not in changed for offset in _mask_offsets(mask))
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report whether each row is `contaminated` by the `benchmark`, a table of `item_id` and `text`.

    `overlaps` holds the merged ranges of words, counted from 0, and `n_overlap_words` their length.
    `item_ids` lists the items found; of items that agree all around a hit, the smallest id stands for all.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    found = _materialize_overlaps(texts, benchmark, seeds or SpacedSeeds())
    overlaps = coalesce("overlaps", array())
    return compact_partitions(texts.select("key").join(found, "key", "left")).select(
        col("key.id").alias(id_col),
        col("overlaps").isNotNull().alias("contaminated"),
        total_length(overlaps).alias("n_overlap_words"),
        overlaps.alias("overlaps"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows that overlap no item of the benchmark. Leaks are rare, so most rows pass by without a shuffle."""
    found = _materialize_overlaps(
        select_keyed_texts(docs, id_col, text_col), benchmark, seeds or SpacedSeeds()
    )
    rows = select_keyed_rows(docs, id_col, text_col)
    leaks = BloomFilter(found, xxhash64("key"))
    cleared = compact_partitions(leaks.passing(rows).join(found, "key", "left_anti"))
    return leaks.failing(rows).unionByName(cleared).select("row.*")


def _materialize_overlaps(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    index = materialize_compacted(
        _explode_seeds(benchmark, "item_id", seeds)
        .groupBy("seed", col("context").alias("item_context"), "length")
        .agg(F.min("item_id").alias("item_id")),
        "benchmark-seeds",
    )
    known_seeds = BloomFilter(index, col("seed"), seeds.filter_slots)
    suspects = known_seeds.passing(_explode_seeds(texts, "key", seeds).drop("length"))
    hits = salted_join(
        materialize(suspects, "corpus-seeds"), index, "seed", spread_by="key"
    )
    verified = hits.select(
        "key", "item_id", explode(_overlap_around_hit(seeds)).alias("overlap")
    )
    per_document = verified.groupBy("key").agg(
        merge_ranges(collect_set("overlap")).alias("overlaps"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return materialize_compacted(per_document, "benchmark-overlaps")


def _explode_seeds(texts: DataFrame, owner: str, seeds: SpacedSeeds) -> DataFrame:
    """A row for each `position` and mask, with its `seed` and the hashed words around it, null beyond the text."""
    hashed = transform(
        split_words(_normalize_text(col("text")), TOKEN_PATTERN),
        lambda word: F.hash(word),
    )
    nothing = lit(None).cast("int")
    padded = concat(
        array_repeat(nothing, seeds.reach), hashed, array_repeat(nothing, seeds.window)
    )
    words = col("words")
    position = col("position")
    n_words = size(words) - seeds.reach - seeds.window
    positions = when(
        n_words >= seeds.min_words,
        sequence(lit(0), n_words - seeds.window + seeds.reach),
    )
    hashes = [
        xxhash64(
            lit(number),
            *(
                words[position + (seeds.reach + offset)]
                for offset in _mask_offsets(mask)
            ),
        )
        for number, mask in enumerate(seeds.masks)
    ]
    return (
        texts.select(owner, padded.alias("words"))
        .withColumn("position", explode(positions))
        .select(
            owner,
            "position",
            explode(array(*hashes)).alias("seed"),
            F.slice(words, position + 1, seeds.reach + seeds.window).alias("context"),
            least(n_words, lit(seeds.window)).alias("length"),
        )
    )


def _normalize_text(text: Column) -> Column:
    plain = regexp_replace(lower(text), _INVISIBLE_CHARS_PATTERN, "")
    for ligature, letters in _LIGATURES.items():
        plain = replace(plain, lit(ligature), lit(letters))
    return plain


def _overlap_around_hit(seeds: SpacedSeeds) -> Column:
    """An array with the range of words that the matching windows around a hit cover; null if there are none."""
    length = col("length")
    needed = length - floor(seeds.substitutions * length / seeds.window)
    agreement = zip_with(
        "context", "item_context", lambda ours, theirs: (ours == theirs).cast("int")
    )

    def matching_starts(agrees: Column) -> Column:
        def matches(start: Column) -> Column:
            # A window that leaves either text sums to null.
            return (
                aggregate(
                    F.slice(agrees, start + 1, length),
                    lit(0),
                    lambda total, one: total + one,
                )
                >= needed
            )

        return F.filter(sequence(lit(0), lit(seeds.reach)), matches)

    def covered(starts: Column) -> Column:
        origin = col("position") - seeds.reach
        first = origin + array_min(starts)
        last = origin + array_max(starts)
        return when(
            size(starts) > 0,
            array(struct(first.alias("start"), (last + length).alias("end"))),
        )

    return bind(bind(agreement, matching_starts), covered)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, mark in enumerate(mask) if mark == "1"]
