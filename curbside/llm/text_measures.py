"""Counts that describe one text, as native expressions. Words end at ASCII white space; null has none."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from curbside.llm.arrays import (
    WORD_PATTERN,
    bind,
    merge_ranges,
    total_length,
    map_sliding_windows,
    split_words,
)

REPEAT_WINDOW = 8

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as are be by this from at
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les un une du que est pour qui dans par sur au pas
    el en y los se del las por con no una para es al lo
""".split()


def measure(rows: DataFrame, text: Column, *carried: Column | str) -> DataFrame:
    """The `carried` columns and these counts of `text`, all long:

    n_words, n_distinct_words, n_stop_words
    word_chars: code points in words
    n_symbols: characters of `#*$%&|<>`
    n_lines, n_dup_lines: lines with a word, and those among them that equal an earlier line
    n_repeat_words: words in windows of eight that occur twice or more, the first occurrence included
    n_non_letters, n_capitals: such characters in words
    n_stray_marks: punctuation that prose would not have, namely runs of marks and symbols that stand alone
    n_echo_words: words that equal the word before
    """
    split = rows.select(
        struct(*carried).alias("carried"), coalesce(text, lit("")).alias("text")
    ).withColumns(
        {
            "words": split_words(col("text")),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    words, lines = col("words"), col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind(
            map_sliding_windows(words, REPEAT_WINDOW, lambda run: xxhash64(*run)),
            _count_words_in_repeated_ngrams,
        ),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_non_letters": _count_matches(r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": _count_matches(r"\p{Lu}"),
        "n_stray_marks": _count_matches(
            r"[!?#*$%&|<>_~^](?:[!?#*$%&|<>_~^]+|(?<![!?&])(?<!\S.)(?!\S))"
        ),
        "n_echo_words": bind(words, _count_consecutive_repeats),
    }
    return split.select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_matches(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _count_consecutive_repeats(words: Column) -> Column:
    return size(F.filter(words, lambda word, at: word == get(words, at - 1)))


def _count_words_in_repeated_ngrams(hashes: Column) -> Column:
    """How many words the windows cover whose hash occurs again. Sorting brings equal hashes together."""

    def covered(ordered: Column) -> Column:
        def repeated(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                get(ordered, at - 1)["hash"], get(ordered, at + 1)["hash"]
            )

        return total_length(merge_ranges(F.filter(ordered, repeated)))

    placed = transform(
        hashes,
        lambda value, at: struct(
            value.alias("hash"), at.alias("start"), (at + REPEAT_WINDOW).alias("end")
        ),
    )
    all_distinct = size(array_distinct(hashes)) == size(hashes)
    return when(all_distinct, 0).otherwise(bind(sort_array(placed), covered))
