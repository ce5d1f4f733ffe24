"""Edge cases for every operator and stage: null, empty and long texts, duplicates, name conflicts and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from curbside.execution import create_local_dataframe
from curbside.llm.decontamination import contamination_report
from curbside.llm.html_extraction import extract_main_text
from curbside.llm.language_id import train_language_model
from curbside.llm.line_dedup import repeated_line_report
from curbside.llm.personal_data import find_personal_data, redact_personal_data
from curbside.llm.quality_classifier import train_quality_classifier
from curbside.llm.quality_rules import quality_report
from curbside.llm.simhash import near_duplicate_groups
from curbside.llm.url_filter import evaluate_url_rules
from curbside.llm.workers import sanitize_utf8
from curbside.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, generate_prose

NULL_TEXT, EMPTY_TEXT, LONG_TEXT, REPEATED, SHARED_ID, BROKEN_BYTES = range(6)
ROWS = [
    (NULL_TEXT, None),
    (EMPTY_TEXT, ""),
    (
        LONG_TEXT,
        generate_prose(0, 150_000)
        .replace("ka", "kaq", 5_000)
        .replace(" lo", " hlo", 3_000),
    ),
    (REPEATED, generate_prose(1)),
    (REPEATED, generate_prose(1)),
    (SHARED_ID, generate_prose(2)),
    (SHARED_ID, generate_prose(3)),
    (None, generate_prose(4)),
    (None, None),
]
IDS = [BROKEN_BYTES, *(doc_id for doc_id, _ in ROWS)]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """key row id carried salt words lines votes kept text_hash fingerprint component_id copy removed rest
    start end spans seed position features terms counts probability score host path rule token_ids a.b""".split()


def urls(docs):
    rules = create_local_dataframe(
        docs.sparkSession,
        [("org", "/", "block")],
        "host string, path string, verdict string",
    )
    return evaluate_url_rules(docs, rules, id_col="doc_id", url_col="text")


def overlaps(docs):
    benchmark = create_local_dataframe(
        docs.sparkSession,
        [(None, generate_prose(1)), (1, None)],
        "item_id bigint, text string",
    )
    return contamination_report(docs, benchmark)


# Each report function and its expected column values for null or empty text.
REPORTS = {
    "simhash": (near_duplicate_groups, {"fingerprint": 0, "component_id": NULL_TEXT}),
    "tokens": (
        lambda docs: corpus_pipeline.tokenization(docs.sparkSession, docs, ""),
        {"token_ids": [], "n_tokens": 0, "round_trip": True},
    ),
    "personal_data": (find_personal_data, {"spans": []}),
    "urls": (urls, {"host": "", "path": "", "rule": None, "verdict": "allow"}),
    "language": (
        lambda docs: train_language_model(docs).predict(docs),
        {"lang": "und", "score": 0.0},
    ),
    "classifier": (
        lambda docs: train_quality_classifier(docs).score(docs),
        {"quality_score": 0.0, "kept": False},
    ),
    "rules": (
        quality_report,
        {"n_words": 0, "n_repeat_words": 0, "base_failed": True, "kept": False},
    ),
    "html": (
        lambda docs: extract_main_text(docs, carry=("doc_id",), html_col="text"),
        {"text": ""},
    ),
    "overlaps": (
        overlaps,
        {"contaminated": False, "n_overlap_words": 0, "overlaps": [], "item_ids": []},
    ),
    "lines": (repeated_line_report, {"n_removed_lines": 0, "removed": []}),
}

# Each filter function and the document IDs expected in its output.
FILTERS = {
    "quality_rules": (
        corpus_pipeline.quality_rules,
        [LONG_TEXT, REPEATED, REPEATED, SHARED_ID, SHARED_ID, None],
    ),
    "line_dedup": (corpus_pipeline.line_dedup, IDS),
    "near_dedup": (
        corpus_pipeline.near_dedup,
        [BROKEN_BYTES, NULL_TEXT, LONG_TEXT, REPEATED, SHARED_ID, SHARED_ID, None],
    ),
    "decontamination": (corpus_pipeline.decontamination, IDS),
    "redaction": (lambda spark, docs, data_dir: redact_personal_data(docs), IDS),
}


@pytest.fixture(scope="module")
def docs(spark):
    invalid_utf8_df = spark.sql(f"SELECT {BROKEN_BYTES}L, cast(X'61FF62' AS string)")
    columns = {
        "lang": when(col("doc_id") % 2 == 0, "xx"),
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    df = (
        make_documents(spark, ROWS)
        .union(invalid_utf8_df)
        .withColumns(columns | {name: lit(name) for name in CONFLICTING_COLUMNS})
    )
    return materialize(df, "odd-documents")


@pytest.fixture(scope="module")
def outcomes(spark, docs, sample_dir):
    """Run the operators concurrently on edge-case and empty inputs, yielding futures of their schemas and rows."""
    tables = {"odd": docs, "empty": materialize(docs.limit(0), "no-documents")}

    def run_operator(name, df):
        result = (
            REPORTS[name][0](df)
            if name in REPORTS
            else FILTERS[name][0](spark, df, sample_dir)
        )
        return (
            result.dtypes,
            (sanitize_utf8(result) if "text" in result.columns else result).collect(),
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, kind): pool.submit(run_operator, name, tables[kind])
            for name in REPORTS | FILTERS
            for kind in tables
        }


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_well_defined_row_per_input_row(outcomes, name):
    _, rows = outcomes[name, "odd"].result()
    assert_same_rows([(row.doc_id,) for row in rows], zip(IDS))
    for row in rows:
        if row.doc_id in (NULL_TEXT, EMPTY_TEXT):
            assert {column: row[column] for column in REPORTS[name][1]} == REPORTS[
                name
            ][1]
    first, second = (row for row in rows if row.doc_id == REPEATED)
    assert first == second


@pytest.mark.parametrize("name", FILTERS)
def test_filter_preserves_input_columns(outcomes, docs, name):
    dtypes, rows = outcomes[name, "odd"].result()
    assert dtypes == docs.dtypes
    assert_same_rows([(row.doc_id,) for row in rows], zip(FILTERS[name][1]))
    assert all(row[column] == column for row in rows for column in CONFLICTING_COLUMNS)
    assert all(row[:2] in ROWS for row in rows if row.doc_id != BROKEN_BYTES)


@pytest.mark.parametrize("name", [*REPORTS, *FILTERS])
def test_empty_input_returns_no_rows_with_same_output_schema(outcomes, name):
    assert outcomes[name, "empty"].result() == (outcomes[name, "odd"].result()[0], [])
