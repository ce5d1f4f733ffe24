"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage consumes the previous stage's output, and all but the last preserve its columns. Intermediate results
are written as Parquet to the shared checkpoint directory, so executor loss never recomputes an earlier stage.
Null and duplicate ids, duplicate rows and extra columns pass through; empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from curbside.llm.decontamination import drop_contaminated
from curbside.llm.line_dedup import remove_repeated_lines
from curbside.llm.quality_rules import filter_by_quality
from curbside.llm.queries import read_table
from curbside.llm.simhash import SimHashConfig, drop_near_duplicates
from curbside.llm.tokenization import encode_documents, load_model
from curbside.session import build_session
from curbside.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rule vote, including all with null or empty text."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and recompute `n_chars`.

    Documents emptied by deduplication are dropped. Texts that were already null or empty are unchanged.
    """
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, radius=2))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check the decode round trip. Null and empty texts produce no token ids."""
    return encode_documents(docs, load_model())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
