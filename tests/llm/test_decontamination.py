"""Test spaced-seed search against brute-force comparison of all window pairs. Benchmark items are synthetic."""

import random

import pytest

from curbside.execution import create_local_dataframe
from curbside.llm.decontamination import (
    SpacedSeeds,
    contamination_report,
    drop_contaminated,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    make_numbered_documents,
    generate_prose,
    words,
)


def make_benchmark(spark, items):
    return create_local_dataframe(
        spark, enumerate(items), "item_id bigint, text string"
    )


@pytest.mark.parametrize("filter_slots", [1, 1 << 21])
def test_overlaps_match_brute_force_regardless_of_filter_saturation(
    spark, filter_slots
):
    rng = random.Random(5)
    items = [words(100 + length, length) for length in (7, 8, 9, 12, 13, 14, 25, 40)]
    texts = []
    for seed in range(150):
        item = rng.choice(items)
        excerpt = [
            word if rng.random() > 0.14 else "other"
            for word in item[rng.choice([0, 0, 3]) :]
        ]
        texts.append(
            " ".join(
                [
                    *words(seed, rng.choice([0, 2, 9])),
                    *excerpt,
                    *words(-seed, rng.choice([0, 9])),
                ]
            )
        )
    items = [*map(" ".join, items), None, ""]

    seeds = SpacedSeeds(filter_slots=filter_slots)
    rows = collect_by_id(
        contamination_report(
            make_numbered_documents(spark, texts), make_benchmark(spark, items), seeds
        )
    )
    for doc_id, text in enumerate(texts):
        expected = brute_force.overlapping_words(text, items)
        assert {
            position
            for start, end in rows[doc_id].overlaps
            for position in range(start, end)
        } == expected
        assert (rows[doc_id].contaminated, rows[doc_id].n_overlap_words) == (
            bool(expected),
            len(expected),
        )
    assert 30 < sum(row.contaminated for row in rows.values()) < 120


def test_detects_contamination_without_seven_consecutive_matching_words(spark):
    item = words(1, 30)
    perturbed = ", ".join(
        "other" if i % 7 == 3 else word.upper() for i, word in enumerate(item)
    )
    texts = [
        f"{generate_prose(1, 50_000)}\n{perturbed}",
        generate_prose(2),
        " ".join(item[:12]),
    ]
    benchmark_df = make_benchmark(
        spark, [generate_prose(3), " ".join(item), " ".join(item)]
    )
    assert collect_by_id(
        contamination_report(make_numbered_documents(spark, texts), benchmark_df)
    )[0].item_ids == [1]
    assert_same_rows(
        drop_contaminated(make_numbered_documents(spark, texts), benchmark_df),
        [(1, texts[1]), (2, texts[2])],
    )


def test_detects_contamination_with_ligatures_invisible_characters_and_cjk_text(spark):
    latin = "Which official first filed the flawed traffic figures in the final fiscal brief"
    chinese = "这是一个用于测试的虚构问题请选出唯一正确的答案"
    contaminated = [
        latin.replace("ffi", "ﬃ").replace("fi", "ﬁ").replace("fl", "ﬂ"),
        latin.replace("i", "i\u00ad").replace("e", "\u200be"),
        f"前文{chinese}后文",
        chinese.replace("虚", "假"),
    ]
    clean = [generate_prose(1), chinese[::-1], chinese[:9]]
    result_df = drop_contaminated(
        make_numbered_documents(spark, clean + contaminated),
        make_benchmark(spark, [latin, chinese]),
    )
    assert_same_rows(result_df, enumerate(clean))


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_numbered_documents(spark, [generate_prose(1)]),
            make_benchmark(spark, []),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))
