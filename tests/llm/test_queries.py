"""Tests for the results and physical plans of the built-in queries and the pipeline on the sample tables."""

import hashlib
import html
import re
import zlib
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import avg, col, when

import corpus_pipeline
from curbside.execution import create_local_dataframe
from curbside.llm import queries
from curbside.llm.quality_classifier import train_quality_classifier
from curbside.llm.tokenization import decode_documents, load_model
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    generate_low_quality_text,
    make_numbered_documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return collect_by_id(queries.read_table(spark, sample_dir, "documents"))


@pytest.fixture(scope="module")
def is_good(spark, sample_dir):
    return {
        row.doc_id: row.quality == 1
        for row in queries.read_table(spark, sample_dir, "labels").collect()
    }


def test_simhash_groups(spark, sample_dir, docs):
    fingerprints = {
        doc_id: brute_force.simhash(doc.text) for doc_id, doc in docs.items()
    }
    roots = brute_force.connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root) for doc_id, root in roots.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)


def test_tokenization_round_trips_every_document(spark, sample_dir, docs):
    tokens = queries.sentencepiece_tokens(spark, sample_dir)
    assert_same_rows(
        decode_documents(tokens, load_model()), [doc[:2] for doc in docs.values()]
    )


def test_personal_data_counts_and_digests(spark, sample_dir, docs):
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(docs) and any(row.spans for row in rows)
    for row in rows:
        spans = brute_force.base_spans(docs[row.doc_id].text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), queries.URL_VERDICTS_SQL, sample_dir
    )


def test_held_out_languages_are_predicted_without_label_leakage(
    spark, sample_dir, docs, tmp_path
):
    held_out = [doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 3 == 1]
    relabelled = when(col("doc_id").isin(held_out), "leak").otherwise(col("lang"))
    docs_df = queries.read_table(spark, sample_dir, "documents").withColumn(
        "lang", relabelled
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_id(queries.language_predictions(spark, str(tmp_path)))
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == set(held_out)
    assert sum(
        rows[doc_id].lang_pred == docs[doc_id].lang for doc_id in held_out
    ) >= 0.97 * len(held_out)


def test_quality_scores_match_held_out_labels(spark, sample_dir, is_good):
    rows = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert sum(
        rows[doc_id].kept == label for doc_id, label in is_good.items()
    ) >= 0.97 * len(is_good)


def test_quality_classifier_generalizes_to_held_out_documents(spark, sample_dir):
    large_sample_dir = str(Path(sample_dir).with_name("sf0.01"))
    corpus = queries.read_table(spark, large_sample_dir, "documents")
    labels = queries.read_table(spark, large_sample_dir, "labels")
    classifier = train_quality_classifier(corpus.join(labels, "doc_id", "left_anti"))
    retention_df = (
        classifier.score(corpus)
        .join(labels, "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    retention_by_label = dict(retention_df.collect())
    assert retention_by_label[0] <= 0.05 and retention_by_label[1] >= 0.99


def test_quality_verdicts_match_held_out_labels(spark, sample_dir, is_good):
    rows = collect_by_id(queries.quality_verdicts(spark, sample_dir))
    assert all(
        rows[doc_id].kept == (label and not rows[doc_id].base_failed)
        for doc_id, label in is_good.items()
    )


def test_page_texts_match_article_content(spark, sample_dir):
    expected = []
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_detects_verbatim_benchmark_contamination(spark, sample_dir, docs):
    items = [
        item.text
        for item in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    verbatim_ids = {
        doc_id
        for doc_id, doc in docs.items()
        if any(item in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_overlaps(spark, sample_dir)
        .where("contaminated")
        .collect()
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert all(
        brute_force.overlapping_words(docs[doc_id].text, items)
        for doc_id in flagged_ids - verbatim_ids
    )


def test_deduplicated_lines(spark, sample_dir, docs):
    ids = sorted(docs)
    expected = brute_force.without_repeated_lines([docs[doc_id].text for doc_id in ids])
    assert_same_rows(
        queries.deduplicated_lines(spark, sample_dir).select("doc_id", "text"),
        zip(ids, expected),
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = generate_prose(1)
    footer = generate_prose(2, 45)
    one_line = generate_prose(3, 2_000, 2_000)
    question = generate_prose(4, 30, 30)
    texts = [
        f"{clean}\n{footer}",
        generate_low_quality_text(1),
        f"{generate_prose(5)}\n{footer}",
        f"{clean}\n{footer}",
        one_line,
        f"{one_line} ka",
        f"{generate_prose(6)}\n{question}",
    ]
    docs_df = make_numbered_documents(spark, texts).selectExpr(
        "*", "'en' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = create_local_dataframe(
        spark, [(1, question)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(
        decode_documents(tokens, load_model()),
        [(0, texts[0]), (2, generate_prose(5)), (4, one_line)],
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.benchmark_overlaps, queries.deduplicated_lines],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, query, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_shuffles_text_at_most_once(spark, sample_dir, name, stage, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stage(
            spark, queries.read_table(spark, sample_dir, "documents"), sample_dir
        ).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    text_shuffles = re.findall(
        r"\) Exchange\nInput .*(?:row|text)#", capsys.readouterr().out
    )
    assert len(text_shuffles) == (name not in ("quality_rules", "tokenization"))
