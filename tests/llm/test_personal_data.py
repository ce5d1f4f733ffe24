"""Tests for pattern-based PII detection and context bootstrapping. All identifiers are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm.identifiers import find_candidate_spans, find_well_formed_spans
from curbside.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, make_numbered_documents, generate_prose

FRAGMENTS = [*"a@.- +()é1", "25", "256", "007", "x@y.z", "1.2.3.4", "4111111111111111"]

SEEDS = [f"Please call me on +44 20 7946 0{n:03d} tonight." for n in range(40)]
FIRST_ROUND_TEXTS = [
    f"Just call me on 7946-1{n:03d} soon. Our fax line 7946-1{n:03d} works."
    for n in range(8)
]
SECOND_ROUND_TEXT = "Their fax line 0113.496.0000 broke."
UNRELATED_TEXT = "Order number 5550-1234 has shipped."


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_well_formed_spans_match_reference_patterns(text):
    assert find_well_formed_spans(text) == brute_force.base_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1 ", "@a.", "(", "a1:", "-."]
)
def test_span_detection_handles_long_repetitive_input(unit):
    text = unit * 200_000 + ", write to kim@mail.example"
    spans = find_well_formed_spans(text)
    assert spans[-1] == ("email", len(text) - 16, len(text))
    assert all(span.end < len(text) for span in find_candidate_spans(text, spans))


@pytest.mark.parametrize("iterations", [1, 3])
def test_bootstrapping_discovers_new_identifiers_iteratively(spark, iterations):
    texts = [
        SECOND_ROUND_TEXT,
        UNRELATED_TEXT,
        generate_prose(1),
        *FIRST_ROUND_TEXTS,
        *SEEDS,
        *[UNRELATED_TEXT] * 30,
    ]
    rows = collect_by_id(
        find_personal_data(
            make_numbered_documents(spark, texts),
            BootstrapConfig(iterations=iterations),
        )
    )

    def get_spans(doc_id):
        return [
            (span.kind, texts[doc_id][span.start : span.end], span.well_formed)
            for span in rows[doc_id].spans
        ]

    assert get_spans(1) == get_spans(2) == []
    assert get_spans(3) == [("phone", "7946-1000", False)] * 2
    assert get_spans(11) == [("phone", "+44 20 7946 0000", True)]
    assert rows[3].spans[0].confidence == pytest.approx(40 / 49)
    if iterations == 1:
        assert get_spans(0) == []
    else:
        assert get_spans(0) == [("phone", "0113.496.0000", False)]
        assert rows[0].spans[0].confidence == pytest.approx(8 * (40 / 49) / 10)


def test_ignores_low_precision_and_single_seed_contexts(spark):
    mixed = [f"Listed under 10.0.0.{n} here" for n in range(5)] + [
        f"Listed under AB-{n}-2025 here" for n in range(9)
    ]
    duplicated = ["Ping host 10.9.9.9 now"] * 50 + ["Ping host build-20251 now"]
    rows = find_personal_data(
        make_numbered_documents(spark, mixed + duplicated)
    ).collect()
    assert all(span.well_formed for row in rows for span in row.spans)


def test_context_does_not_override_failed_validation(spark):
    cards = [
        number
        for n in range(200)
        if find_well_formed_spans(number := f"4000000000000{n:03d}")
    ]
    seeds = (
        [f"Paid by {card} today" for card in cards]
        + [f"Seen from 10.0.0.{n} again" for n in range(20)]
        + SEEDS
    )
    expected = {
        "Paid by 4111111111111112 today": [],
        "Seen from 10.0.0.256 again": [],
        "Paid by 4111-XXXX-XXXX-1111 today": ["card"],
        "Seen from 2001:db8::17 again": ["ip"],
        "Please call me on 0044 20 7946 0001 tonight.": ["phone"],
    }
    rows = collect_by_id(
        find_personal_data(make_numbered_documents(spark, [*expected, *seeds]))
    )
    assert {
        text: [span.kind for span in rows[doc_id].spans]
        for doc_id, text in enumerate(expected)
    } == expected


def test_redaction_uses_code_point_offsets_and_merges_overlaps(spark):
    texts = [
        "😀 kim@mail.example, 4111 1111 1111 1111.",
        "root@10.0.0.1 logged in",
        "nothing here",
        "",
        None,
    ]
    expected = ["😀 [EMAIL], [CARD].", "[EMAIL] logged in", "nothing here", "", None]
    assert_same_rows(
        redact_personal_data(make_numbered_documents(spark, texts)), enumerate(expected)
    )
