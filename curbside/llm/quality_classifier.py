"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics vote on every document, expectation-maximisation estimates their accuracies, and the
resulting posterior probabilities train a logistic regression on hashed words and word suffixes. The scorer
uses only the text, so it generalises to low-quality documents that resemble the flagged ones but pass the
heuristics' thresholds, and it can be applied to other corpora without the heuristics.

Texts are never truncated, and ids, including nulls, are passed through unchanged. Empty input produces no
scorer and no rows. Other columns are ignored, regardless of their names.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    get,
    lit,
    posexplode,
    substring,
    transform,
    when,
    xxhash64,
)

from curbside.llm.arrays import WORD_PATTERN, bind, split_words
from curbside.llm.frames import bounded_sample
from curbside.llm.quality_rules import RULES
from curbside.llm.text_measures import measure
from curbside.llm.weak_labels import (
    LabellingFunction,
    LabelModel,
    fit_label_model,
    apply_labelling_functions,
)
from curbside.sources.scratch import materialize

# A normalised bag of words captures neither length nor repeated passages, so those rules would add label noise.
LABELLING_FUNCTIONS = tuple(
    rule
    for rule in RULES
    if rule.name not in ("length", "repeated_lines", "repeated_words")
)

_TRAINING_ROWS_PER_TASK = 2_500


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the scorer trained from it. `scorer` is None if no training text had any words."""

    label_model: LabelModel
    scorer: LogisticRegressionModel | None

    def score(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's `quality_score` from 0 to 1, and a `kept` flag for scores at or above the threshold.

        Null, empty and blank texts score 0, as do all rows if there is no scorer. Duplicate rows get the same score.
        Runs in a single pass without a shuffle.
        """
        texts = docs.select(
            col(id_col).alias("id"), col(text_col).cast("string").alias("text")
        )
        score = lit(0.0)
        if self.scorer is not None:
            texts = self.scorer.transform(
                _with_features(texts, self.scorer.numFeatures)
            )
            score = when(
                _has_words(), vector_to_array(col("probability"))[1]
            ).otherwise(0.0)
        scored = texts.select(col("id").alias(id_col), score.alias("quality_score"))
        return scored.withColumn("kept", col("quality_score") >= threshold)


def train_quality_classifier(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_docs: int = 20_000,
    n_features: int = 1 << 16,
    reg_param: float = 2e-3,
    text_col: str = "text",
) -> QualityClassifier:
    """Fit the label model on all documents, then train the scorer on at most `max_training_docs` of them.

    Texts are deduplicated, and those without words are excluded. Sampling is based on a hash of the text.
    """
    texts = docs.select(col(text_col).cast("string").alias("text")).filter(_has_words())
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    votes = measure(hashed, col("text"), "text_hash").select(
        "text_hash", apply_labelling_functions(labelling_functions).alias("votes")
    )
    distinct_votes = materialize(votes.distinct(), "quality-votes")
    label_model = fit_label_model(distinct_votes, len(labelling_functions))
    n_docs = distinct_votes.count()
    if not n_docs:
        return QualityClassifier(label_model, None)

    sampled_votes = bounded_sample(
        distinct_votes, "text_hash", max_training_docs, n_docs
    )
    labels = sampled_votes.select(
        "text_hash", label_model.posterior(col("votes")).alias("good")
    )
    training_docs = hashed.join(broadcast(labels), "text_hash").distinct()
    # Represent each soft label as one negative and one positive example, weighted by the class probabilities.
    examples = _with_features(training_docs, n_features).select(
        "features", posexplode(array(1 - col("good"), "good")).alias("label", "weight")
    )
    n_partitions = 1 + min(n_docs, max_training_docs) // _TRAINING_ROWS_PER_TASK
    # The L1 half of the elastic net penalty keeps the scorer from overfitting to rare words.
    regression = LogisticRegression(
        weightCol="weight", regParam=reg_param, elasticNetParam=0.5, maxIter=50
    )
    return QualityClassifier(
        label_model,
        regression.fit(
            materialize(examples, "quality-examples").coalesce(n_partitions)
        ),
    )


def _with_features(texts: DataFrame, n_features: int) -> DataFrame:
    """Add `features`: L2-normalised hashed counts of words, two-character suffixes and consecutive word repeats."""

    def extract_terms(words: Column) -> Column:
        def build_suffix_term(word: Column, i: Column) -> Column:
            suffix = when(word == get(words, i - 1), "echo").otherwise(
                substring(word, -2, 2)
            )
            return concat(lit(" "), suffix)

        return concat(words, transform(words, build_suffix_term))

    terms = texts.withColumn("terms", bind(split_words(col("text")), extract_terms))
    term_counts = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=n_features
    ).transform(terms)
    return Normalizer(inputCol="counts", outputCol="features").transform(term_counts)


def _has_words() -> Column:
    return col("text").rlike(WORD_PATTERN)
