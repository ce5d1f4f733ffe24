"""Test held-out accuracy, multiple centroids per language, and rejection, using synthetic languages."""

import numpy as np
import pytest

from curbside.execution import create_local_dataframe
from curbside.llm.language_id import UNDETERMINED, train_language_model
from tests.llm.corpus import collect_by_id, make_numbered_documents, words

LANGUAGE_SYLLABLES = [
    ("north", ("sk", "yr", "fjo", "hv", "ald", "ø", "tt", "un")),
    ("south", ("la", "mi", "ño", "que", "ra", "ti", "ce", "o")),
    ("east", ("zh", "ov", "ka", "pri", "sly", "e", "dn", "ya")),
    ("east", ("ж", "ов", "ка", "при", "слы", "е", "дн", "я")),
]
UNSEEN_SYLLABLES = ("wub", "gex", "pho", "amb", "xi", "ogg", "bb", "ew")


def text(seed, syllables, word_count=60):
    return " ".join(words(seed, word_count, syllables))


def make_labelled_df(spark, rows):
    return create_local_dataframe(spark, rows, "lang string, text string")


def training_rows():
    rows = [
        (lang, text(seed, syllables, 5 + 4 * seed))
        for lang, syllables in LANGUAGE_SYLLABLES
        for seed in range(30)
    ]
    return [
        *rows,
        *[rows[0]] * 60,
        (None, text(0, UNSEEN_SYLLABLES)),
        ("digits", "123"),
        ("north", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_labelled_df(spark, training_rows()), max_docs_per_language=25
    )


def test_identifies_language_of_short_and_long_held_out_texts(spark, model):
    cases = [
        (lang, text(seed, syllables, count))
        for lang, syllables in LANGUAGE_SYLLABLES
        for seed, count in ((99, 4), (98, 300))
    ]
    rows = collect_by_id(
        model.predict(
            make_numbered_documents(spark, [sample.upper() for _, sample in cases])
        )
    )
    assert [rows[doc_id].lang for doc_id in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert all(0 < row.score <= 1 for row in rows.values())


def test_learns_separate_centroids_per_script(model):
    assert set(model.languages) == {"north", "south", "east"}
    east_centroids = model.centroids[:, np.array(model.languages) == "east"]
    assert np.linalg.norm(east_centroids, axis=0) == pytest.approx(1, abs=1e-4)
    assert (east_centroids.T @ east_centroids).min() < 0.2


def test_rejects_unknown_languages_and_non_alphabetic_text_as_undetermined(
    spark, model
):
    rows = collect_by_id(
        model.predict(
            make_numbered_documents(
                spark, [text(1, UNSEEN_SYLLABLES), "12 + 3 = ① ́", None]
            )
        )
    )
    assert (
        rows[0].rejected
        and rows[0].lang == UNDETERMINED
        and rows[0].nearest_lang in model.languages
    )
    assert rows[1][1:] == rows[2][1:] == (UNDETERMINED, 0.0, True, UNDETERMINED)


def test_model_is_independent_of_row_order(spark, model):
    retrained = train_language_model(
        make_labelled_df(spark, training_rows()[::-1]).repartition(3),
        max_docs_per_language=25,
    )
    assert retrained.languages == model.languages and np.array_equal(
        retrained.centroids, model.centroids
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    assert (
        tied_model.predict(make_numbered_documents(spark, ["same words"])).first().lang
        == "a"
    )
