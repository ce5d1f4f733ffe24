"""Queries that run each corpus operator with its production settings on a folder of `<table>.parquet` tables.

The tables are `documents` (doc_id, text, lang), `pages` (page_id, url, html) and `benchmark` (item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from curbside.execution import create_local_dataframe
from curbside.llm.decontamination import contamination_report
from curbside.llm.html_extraction import extract_main_text
from curbside.llm.identifiers import PII_TYPES
from curbside.llm.language_id import train_language_model
from curbside.llm.line_dedup import repeated_line_report
from curbside.llm.personal_data import find_personal_data
from curbside.llm.quality_classifier import train_quality_classifier
from curbside.llm.quality_rules import quality_report
from curbside.llm.simhash import near_duplicate_groups
from curbside.llm.tokenization import encode_documents, load_model
from curbside.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules
from curbside.sources.dataset import Dataset

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS row_id, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, folder).location(table).pattern)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    return encode_documents(read_table(spark, folder, "documents"), load_model())


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans of each document, plus counts by type and a digest of the well-formed ones."""
    detections = find_personal_data(read_table(spark, folder, "documents"))
    well_formed = F.filter("spans", lambda span: span["well_formed"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(well_formed, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(format_spans(well_formed), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host and path, and whether `URL_RULES` allow it."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return evaluate_url_rules(read_table(spark, folder, "pages"), rules)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's closest language, with a third of the documents held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = train_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    docs = read_table(spark, folder, "documents")
    return train_quality_classifier(docs).score(docs)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main text metrics and the result of the rule-based quality filter."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    report = quality_report(read_table(spark, folder, "documents"))
    return report.select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_probability"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(
        read_table(spark, folder, "pages"), carry=("page_id", "url")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark."""
    return contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the passages of three or more lines that occur earlier in the corpus."""
    return repeated_line_report(read_table(spark, folder, "documents"))
