"""Identify languages with a nearest-centroid classifier.

Each text is encoded as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical k-means fits
several centroids per language to cover different scripts or styles. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected if that score is far below the baseline for its length.

Document frequencies and baseline scores are computed from all labelled documents. Only the centroids are fitted
on a bounded sample. Prediction takes a single pass with no shuffle.

Texts are never truncated, and IDs, including nulls, are passed through unchanged. Duplicate rows get the same
result. Empty input produces a model with no languages in training and no rows in prediction. Other columns are
ignored regardless of name.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from curbside.execution import collect_bounded
from curbside.functions.lookup import lookup
from curbside.llm.frames import hash_to_uniform
from curbside.llm.workers import (
    Batches,
    map_batches,
    map_texts,
    sanitize_utf8,
    chunk_text_batches,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_BUCKET_BITS = 15
NUM_BUCKETS = 1 << NGRAM_BUCKET_BITS

# Limits the size of the broadcast model. Each centroid takes 128 KB.
MAX_CENTROIDS = 2_000

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_OTHER, _MARK, _LETTER = range(3)
_K_MEANS_ITERATIONS = 10
_MIN_CLUSTER_SIZE = 5

SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    `centroids` has one column per centroid, labelled by the matching entry in `languages`.
    `usual_cosines` maps each language to its text size classes and the baseline (mean) cosine similarity of each.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    usual_cosines: dict[str, tuple[list[int], list[float]]] = field(
        default_factory=dict
    )

    def predict(
        self,
        docs: DataFrame,
        tolerance: float = 0.6,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's `nearest_lang`, cosine similarity `score` (0 to 1), `rejected` flag and predicted `lang`.

        A text that scores below `tolerance` times the baseline is rejected, and its `lang` is set to `und`.
        Null texts and texts without letters are also rejected, with `nearest_lang` `und` and score 0, as are all
        texts if the model has no languages. Ties resolve to the first language in alphabetical order.
        """
        scored_df = self._nearest(
            docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        )
        is_rejected = (col("score") == 0) | (
            col("score") < tolerance * col("usual_score")
        )
        predicted_lang = when(is_rejected, UNDETERMINED).otherwise(col("nearest_lang"))
        return scored_df.select(
            col("id").alias(id_col),
            "nearest_lang",
            "score",
            is_rejected.alias("rejected"),
            predicted_lang.alias("lang"),
        )

    def _nearest(self, texts: DataFrame) -> DataFrame:
        broadcast_model = texts.sparkSession.sparkContext.broadcast(self)
        output_schema = (
            "nearest_lang string, score double, size_class int, usual_score double"
        )
        return map_texts(
            texts,
            lambda chunk: map(broadcast_model.value._classify, chunk),
            output_schema,
        )

    def _classify(self, text: str | None) -> tuple[str, float, int, float]:
        buckets, weights = _tfidf_vector(text, self.idf)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, 0, 0.0
        cosines = weights @ self.centroids[buckets]
        language = self.languages[cosines.argmax()]
        size_class = len(buckets).bit_length()
        baseline_score = np.interp(
            size_class, *self.usual_cosines.get(language, ([0], [0.0]))
        )
        return (
            language,
            min(float(cosines.max()), 1.0),
            size_class,
            float(baseline_score),
        )


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_docs_per_language: int = 2_000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train a classifier on the rows that have a language label and at least one letter in their text.

    Each language's centroids are fitted on at most `max_docs_per_language` distinct texts, sampled by hash.
    """
    labelled_df = sanitize_utf8(
        docs.select(
            col(lang_col).cast("string").alias("lang"), col(text_col).alias("text")
        )
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    counts_df = labelled_df.groupBy("lang").agg(
        count("*").alias("docs"), count_distinct(hash_to_uniform("text")).alias("texts")
    )
    lang_counts = collect_bounded(
        counts_df, "languages", MAX_CENTROIDS // centroids_per_language
    )
    if not lang_counts:
        return LanguageModel(
            np.ones(NUM_BUCKETS), np.zeros((NUM_BUCKETS, 0), np.float32), ()
        )

    idf = _compute_idf(labelled_df, sum(row.docs for row in lang_counts))
    sample_fractions = {
        row.lang: max_docs_per_language / row.texts for row in lang_counts
    }
    sample_df = (
        labelled_df.filter(
            hash_to_uniform("text") < lookup(col("lang"), sample_fractions)
        )
        .distinct()
        .withColumn("draw", hash_to_uniform("text"))
    )

    def fit_centroids(group: pa.Table) -> pa.Table:
        texts = group.sort_by("draw")["text"][:max_docs_per_language]
        centroids = _spherical_k_means(
            [_tfidf_vector(text.as_py(), idf) for text in texts], centroids_per_language
        )
        return pa.table(
            {
                "lang": group["lang"][:1],
                "centroids": [centroids.astype(np.float32).tobytes()],
            }
        )

    centroid_rows = (
        sample_df.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
        .collect()
    )
    centroids_by_lang = {
        row.lang: np.frombuffer(row.centroids, np.float32).reshape(NUM_BUCKETS, -1)
        for row in sorted(centroid_rows)
    }
    languages = tuple(
        lang for lang, centroids in centroids_by_lang.items() for _ in centroids.T
    )
    model = LanguageModel(
        idf,
        np.hstack(
            [np.zeros((NUM_BUCKETS, 0), np.float32), *centroids_by_lang.values()]
        ),
        languages,
    )
    return replace(
        model, usual_cosines=_compute_baseline_cosines(model._nearest(labelled_df))
    )


def _compute_idf(labelled_df: DataFrame, n_docs: int) -> np.ndarray:
    partial_counts_df = map_batches(
        labelled_df.select("text"),
        _count_document_frequencies,
        "bucket long, docs long",
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("docs").alias("docs")).toArrow()
    )
    doc_frequencies = np.zeros(NUM_BUCKETS)
    doc_frequencies[totals["bucket"].to_numpy()] = totals["docs"].to_numpy()
    return 1 + np.log((1 + n_docs) / (1 + doc_frequencies))


def _count_document_frequencies(batches: Batches) -> Batches:
    doc_frequencies = np.zeros(NUM_BUCKETS, np.int64)
    for chunk in chunk_text_batches(batches):
        for text in chunk["text"].to_pylist():
            doc_frequencies[_ngram_counts(text)[0]] += 1
    yield pa.record_batch(
        {
            "bucket": np.flatnonzero(doc_frequencies),
            "docs": doc_frequencies[doc_frequencies > 0],
        }
    )


def _compute_baseline_cosines(
    scored_df: DataFrame,
) -> dict[str, tuple[list[int], list[float]]]:
    """Compute the mean cosine similarity per language and size class over deduplicated, correctly classified rows.

    Each curve starts at zero for empty text and is non-decreasing. A size class with only a few texts that are
    their own centroids would score too high, so each value is capped by those of the larger size classes.
    """
    correct_df = scored_df.filter(col("lang") == col("nearest_lang")).distinct()
    mean_scores = sorted(
        collect_bounded(
            correct_df.groupBy("lang", "size_class").avg("score"), "size classes"
        )
    )
    curves = {}
    for lang, rows in groupby(mean_scores, key=lambda row: row.lang):
        _, size_classes, cosines = zip(*rows, strict=True)
        curves[lang] = [0, *size_classes], [
            0.0,
            *(min(cosines[index:]) for index in range(len(cosines))),
        ]
    return curves


def _spherical_k_means(vectors: list[SparseFeatures], k: int) -> np.ndarray:
    """Return up to `k` unit-length centroids as matrix columns, initialised from the first `k` vectors.

    Very small clusters are dropped because they would overfit to their texts rather than represent the language.
    """
    assignments = np.arange(min(k, len(vectors)))
    for _ in range(_K_MEANS_ITERATIONS):
        sums = np.zeros((NUM_BUCKETS, k))
        sizes = np.bincount(assignments, minlength=k)
        for (buckets, weights), cluster in zip(vectors, assignments):
            sums[buckets, cluster] += weights
        sums = sums[:, sizes >= min(_MIN_CLUSTER_SIZE, sizes.max())]
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=0), 1)
        assignments = [
            (weights @ centroids[buckets]).argmax() for buckets, weights in vectors
        ]
    return centroids


def _tfidf_vector(text: str | None, idf: np.ndarray) -> SparseFeatures:
    buckets, counts = _ngram_counts(text)
    weights = (1 + np.log(counts)) * idf[buckets]
    return buckets, weights / (np.linalg.norm(weights) or 1)


def _ngram_counts(text: str | None) -> SparseFeatures:
    """Return n-gram hash buckets and their counts, after lowercasing and collapsing word separators to one space."""
    code_points = np.frombuffer(
        f" {text or ''} ".lower().encode("utf-32-le"), np.uint32
    )
    char_classes = _character_classes()[code_points]
    if char_classes.max() < _LETTER:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    in_word = char_classes != _OTHER
    characters = np.where(in_word, code_points, np.uint32(ord(" ")))[
        in_word | np.append(True, in_word[:-1])
    ]
    return np.unique(
        np.concatenate(list(_ngram_buckets(characters))), return_counts=True
    )


def _ngram_buckets(characters: np.ndarray) -> Iterator[np.ndarray]:
    hashes = np.zeros(len(characters) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + characters[offset:]) * _HASH_MULTIPLIER
        yield hashes >> (32 - NGRAM_BUCKET_BITS)


@cache
def _character_classes() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], _OTHER) for category in categories),
        np.uint8,
    )
