"""Tests comparing SimHash fingerprints, links and near-duplicate groups with a brute-force reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbside.execution import create_local_dataframe
from curbside.llm.components import find_connected_components
from curbside.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import make_documents, make_numbered_documents, generate_prose

ALL_BITS = 2**64 - 1


def within_hamming_distance(radius):
    return lambda a, b: ((a ^ b) & ALL_BITS).bit_count() <= radius


@given(st.text("abAZÉé😀 \t\n\x0b\x1c\x85\xa0\0"), st.integers(1, 4))
def test_fingerprints_match_brute_force(text, shingle_size):
    assert fingerprint(text, shingle_size) & ALL_BITS == brute_force.simhash(
        text, shingle_size
    )


def test_fingerprint_does_not_truncate_long_text():
    text = "ka " * 70_000 + "lo " * 70_010
    assert (
        fingerprint(text, 3) == fingerprint("lo lo lo", 3) != fingerprint("ka ka ka", 3)
    )


@pytest.mark.parametrize(
    "settings", [SimHashConfig(), SimHashConfig(radius=3, tile_size=4, shard_size=8)]
)
def test_links_produce_same_components_as_all_pairs_comparison(spark, settings):
    rng = random.Random(3)
    values = {0, ALL_BITS, 1 << 63}
    for _ in range(40):
        value = rng.choice([0, ALL_BITS, *(rng.getrandbits(64) for _ in range(8))])
        for _ in range(12):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, settings.radius + 1))
            )
            values.add(value)
    signed = {value - (value >> 63 << 64) for value in values}
    links = link_fingerprints(
        create_local_dataframe(spark, zip(signed), "fingerprint long"), settings
    )
    expected = brute_force.connected_components(
        signed, within_hamming_distance(settings.radius)
    )
    assert_same_rows(
        find_connected_components(links),
        [(node, root) for node, root in expected.items() if node != root],
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    shuffled = random.Random(1).sample(range(1_000, 1_200), 200)
    chains = [*zip(range(199), range(1, 200)), *zip(shuffled, shuffled[1:])]
    star = [(9_999, leaf) for leaf in range(5_000, 5_300)]
    roots = find_connected_components(
        create_local_dataframe(
            spark, [*chains, *star, (7, 7), (None, 3)], "a long, b long"
        )
    )
    assert_same_rows(
        roots.groupBy("root").count(), [(0, 199), (1_000, 199), (5_000, 300)]
    )


def test_groups_match_brute_force_on_skewed_data(spark):
    originals = [generate_prose(seed, 900) for seed in range(10)]
    edited = [
        f"{text} {suffix}"
        for text in originals
        for suffix in ("ka", "lo mi", "ten ru sa bel")
    ]
    texts = [
        *edited,
        *originals,
        *[originals[0].upper()] * 25,
        None,
        "",
        " \n",
        "one",
        "two words",
    ]
    fingerprints = [brute_force.simhash(text) for text in texts]
    expected = brute_force.connected_components(
        range(len(texts)),
        lambda a, b: within_hamming_distance(2)(fingerprints[a], fingerprints[b]),
    )
    assert len(set(expected.values())) < len(set(fingerprints))

    rows = near_duplicate_groups(make_numbered_documents(spark, texts)).collect()
    actual = [
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in rows
    ]
    assert_same_rows(
        actual,
        [(doc_id, fingerprints[doc_id], root) for doc_id, root in expected.items()],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    first = generate_prose(1)
    second = generate_prose(2)
    third = generate_prose(3)
    rows = [
        (5, first),
        (2, first),
        (2, first),
        (None, first),
        (2, second),
        (None, third),
        (None, third),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, [*rows, (9, ""), (8, None)])
    )
    assert_same_rows(
        deduplicated_df, [(2, first), (2, second), (None, third), (8, None)]
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimHashConfig(radius=64)
