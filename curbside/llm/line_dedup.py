"""Deduplicate passages using sliding windows of consecutive lines.

Every window is hashed, and a partial aggregation finds the first occurrence of each hash in the corpus. Lines
covered by later occurrences are merged into ranges and removed. Only hashes and positions are compared; the
texts are shuffled once, for the join with their ranges.

Lines are split on `\\n` and trimmed before comparison. Blank lines are excluded from windows, but are removed
if they fall inside a duplicate window. Occurrences are ordered by ID (nulls last), then text hash, then line
number. Rows with the same ID and text are treated as one document and get the same result.
Null texts, empty texts and texts with fewer lines than a window are left unchanged.
Texts are scanned in full, empty input produces empty output, and other columns may have any name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    flatten,
    inline,
    lit,
    md5,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from curbside.llm.arrays import (
    WHITE_SPACE,
    bind,
    merge_ranges,
    total_length,
    map_sliding_windows,
)
from curbside.llm.frames import (
    select_keyed_rows,
    select_keyed_texts,
    salted_join,
    materialize_compacted,
)
from curbside.sources.scratch import materialize

WINDOW_LINES = 3


def repeated_line_report(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's deduplicated `text`, `n_removed_lines` and zero-based `removed` line ranges."""
    texts = select_keyed_texts(docs, id_col, text_col)
    removed_ranges = coalesce("removed", array())
    return texts.join(
        _materialize_duplicate_ranges(texts, window_lines), "key", "left"
    ).select(
        col("key.id").alias(id_col),
        _remove_line_ranges(col("text"), col("removed")).alias("text"),
        total_length(removed_ranges).alias("n_removed_lines"),
        removed_ranges.alias("removed"),
    )


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate passages and drop any document that becomes blank as a result."""
    ranges_df = _materialize_duplicate_ranges(
        select_keyed_texts(docs, id_col, text_col), window_lines
    )
    deduplicated_df = (
        select_keyed_rows(docs, id_col, text_col)
        .join(ranges_df, "key", "left")
        .withColumn("rest", _remove_line_ranges(col("row")[text_col], col("removed")))
        .filter(col("removed").isNull() | (_trim_whitespace(col("rest")) != ""))
    )
    return deduplicated_df.select(
        col("row").withField(text_col, col("rest")).alias("row")
    ).select("row.*")


def _materialize_duplicate_ranges(texts: DataFrame, window_lines: int) -> DataFrame:
    """Materialize the merged duplicate line ranges as `removed`, omitting documents that have none."""
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    hashed_windows = map_sliding_windows(
        _numbered_lines(col("text")), window_lines, _hash_line_window
    )
    occurrences_df = materialize(
        texts.select("key", inline(hashed_windows)), "line-windows"
    )
    sort_key = struct(col("key.id").isNull().alias("unnamed"), "key", "start")
    duplicate_hashes_df = (
        occurrences_df.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("times"))
        .filter(col("times") > 1)
    )
    duplicates_df = salted_join(
        occurrences_df, duplicate_hashes_df, "digest", spread_by="key"
    ).filter(sort_key != col("first"))
    ranges_df = duplicates_df.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    merged_ranges_df = materialize_compacted(
        ranges_df.select("key", merge_ranges(col("ranges")).alias("removed")),
        "line-ranges",
    )
    # The ranges grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    return merged_ranges_df.hint("shuffle_hash")


def _numbered_lines(text: Column) -> Column:
    lines = transform(
        split(text, "\n"),
        lambda line, index: struct(
            index.alias("at"), _trim_whitespace(line).alias("line")
        ),
    )
    return F.filter(lines, lambda numbered_line: numbered_line["line"] != "")


def _hash_line_window(lines: list[Column]) -> Column:
    # Use a 128-bit hash because 64-bit hashes would collide across the windows of a web-scale corpus.
    digest = unhex(
        md5(concat_ws("\n", *(numbered_line["line"] for numbered_line in lines)))
    )
    return struct(
        digest.alias("digest"),
        lines[0]["at"].alias("start"),
        (lines[-1]["at"] + 1).alias("end"),
    )


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        removed_indices = flatten(
            transform(
                ranges,
                lambda line_range: sequence(line_range["start"], line_range["end"] - 1),
            )
        )
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return when(ranges.isNull(), text).otherwise(
        bind(split(text, "\n"), join_remaining_lines)
    )


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))
