"""Test deduplication of line windows against a sequential single-pass reference implementation."""

import random

import pytest

from curbside.llm.line_dedup import remove_repeated_lines, repeated_line_report
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, make_documents, make_numbered_documents


@pytest.mark.parametrize("width", [1, 3])
def test_deduplicated_texts_match_brute_force(spark, width):
    rng = random.Random(9)
    lines = ["a", "b", "c", "d", "é", "f", "g", " a\r", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(120)]
    texts += [f"own {n}\nsame\nold\nfooter" for n in range(60)]
    report_df = repeated_line_report(
        make_numbered_documents(spark, texts), width
    ).select("doc_id", "text")
    assert_same_rows(
        report_df, enumerate(brute_force.without_repeated_lines(texts, width))
    )


def test_merges_overlapping_windows_and_keeps_shorter_repeats(spark):
    rows = collect_by_id(
        repeated_line_report(
            make_numbered_documents(
                spark, ["a\nb\nc\nd", "x\na\nb\nc\nd\ny\na\nb\nz\nb\n\nc\nd"]
            )
        )
    )
    assert rows[0][1:] == ("a\nb\nc\nd", 0, [])
    assert rows[1][1:] == ("x\ny\na\nb\nz", 8, [(1, 5), (9, 13)])


def test_keeps_passage_in_lowest_doc_id_and_drops_emptied_documents(spark):
    passage = "a\nb\nc"
    rows = [
        (None, f"{passage}\nrest"),
        (7, passage),
        (3, passage),
        (3, passage),
        (8, ""),
        (9, None),
    ]
    deduplicated_df = remove_repeated_lines(make_documents(spark, rows))
    assert_same_rows(
        deduplicated_df,
        [(None, "rest"), (3, passage), (3, passage), (8, ""), (9, None)],
    )
