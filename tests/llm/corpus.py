"""Builders for small test corpora. All text, names, addresses and numbers are synthetic."""

import random

from curbside.execution import create_local_dataframe

_FUNCTION_WORDS = "the of and to a in is that it for was on with".split()


def make_documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def make_numbered_documents(spark, texts):
    return make_documents(spark, enumerate(texts))


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def words(
    seed,
    count,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ten",
        "ru",
        "sa",
        "bel",
        "or",
        "vin",
        "de",
        "pu",
        "nas",
    ),
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_prose(seed, word_count=120, words_per_line=15):
    """Generate lines of synthetic words mixed with English function words."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else word
        for word in words(seed, word_count)
    ]
    lines = (
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, word_count, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def generate_low_quality_text(seed):
    """Generate text with one of four quality defects, selected by `seed % 4`."""
    tokens = generate_prose(seed).split()
    return [
        " | ".join(words(seed, 80)),
        " ".join(f"{word}{'#$%&*'[i % 5] * 3}" for i, word in enumerate(tokens)),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(word for word in tokens[:12] for _ in range(6)),
    ][seed % 4]
