"""Quality filtering by rules that vote, instead of rules that must all pass.

Each rule approves, objects or abstains. The rules' accuracies are estimated from their agreement over the
whole corpus, and a document stays if its posterior probability of being good reaches a threshold. One odd
measure therefore does not cost a sound document its place. Only two conditions are absolute: a document
has `base_failed` if it has under 20 words, or if repeats cover more than 30 percent of them.

Everything on the executors is a native expression, and no text is shuffled. Null and empty texts have
counts of zero and fail the base conditions. Repeated rows get the same verdict, and ids play no part.
Texts of any length are measured whole, an empty table gives no rows, and other columns may have any name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from curbside.llm.text_measures import measure
from curbside.llm.weak_labels import (
    LabellingFunction,
    fit_label_model,
    apply_labelling_functions,
)
from curbside.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

RULES = (
    LabellingFunction("length", bad=f"n_words < {MIN_WORDS}", good="n_words >= 50"),
    LabellingFunction(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="n_words > 0 AND word_chars BETWEEN 3.5 * n_words AND 7 * n_words",
    ),
    LabellingFunction(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"
    ),
    LabellingFunction(
        "letters",
        bad="n_non_letters > 0.2 * word_chars",
        good="n_non_letters < 0.08 * word_chars",
    ),
    LabellingFunction(
        "capitals",
        bad="n_capitals > 0.3 * word_chars",
        good="n_capitals < 0.1 * word_chars",
    ),
    LabellingFunction(
        "punctuation",
        bad="n_stray_marks > 0.1 * n_words",
        good="n_stray_marks < 0.02 * n_words",
    ),
    LabellingFunction(
        "stop_words",
        bad="n_stop_words < floor(0.06 * n_words)",
        good="n_stop_words > 0.15 * n_words",
    ),
    LabellingFunction(
        "vocabulary",
        bad="n_distinct_words < pow(n_words, 0.7)",
        good="n_distinct_words > pow(n_words, 0.8)",
    ),
    LabellingFunction(
        "echoes",
        bad="n_echo_words > 0.2 * n_words",
        good="n_echo_words < 0.05 * n_words",
    ),
    LabellingFunction(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    LabellingFunction(
        "repeated_words",
        bad="n_repeat_words > 0.3 * n_words",
        good="n_repeat_words < 0.05 * n_words",
    ),
)


def quality_report(
    docs: DataFrame,
    rules: Sequence[LabellingFunction] = RULES,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report each row's measures, `votes`, `base_failed`, `quality_probability` and whether it is `kept`.

    A probability equal to the threshold is enough.
    """
    return _apply_quality_rules(
        docs, col(id_col).alias("id"), rules, threshold, text_col
    ).withColumnRenamed("id", id_col)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[LabellingFunction] = RULES,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """The rows that `quality_report` marks as kept."""
    return (
        _apply_quality_rules(docs, struct("*").alias("row"), rules, threshold, text_col)
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame,
    carried: Column,
    rules: Sequence[LabellingFunction],
    threshold: float,
    text_col: str,
) -> DataFrame:
    measured = measure(
        docs, col(text_col), carried, xxhash64(text_col).alias("text_hash")
    )
    voted = materialize(measured, "text-measures").withColumn(
        "votes", apply_labelling_functions(rules)
    )
    probability = fit_label_model(voted, len(rules)).posterior(col("votes"))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        voted.drop("text_hash")
        .withColumns({"base_failed": base_failed, "quality_probability": probability})
        .withColumn(
            "kept", ~col("base_failed") & (col("quality_probability") >= threshold)
        )
    )
