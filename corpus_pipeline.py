"""Build packed training sequences from raw documents.

    spark-submit corpus_pipeline.py SOURCE TARGET

SOURCE contains `documents.parquet` and `labels.parquet`. Each stage takes (spark, documents, SOURCE) and processes
the full output of the previous stage. Every stage except the last preserves its input columns. Edge-case rows are
handled by each stage's underlying operator, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from forecourt.llm.frames import NormalizedInput, stage
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.lines import remove_repeated_lines
from forecourt.llm.mixing import mix_sources
from forecourt.llm.packing import assemble_sequences, pack_best_fit
from forecourt.llm.queries import (
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    fit_and_classify_quality,
    read_corpus_table,
    tokenize_documents,
)
from forecourt.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if either label class is missing."""
    normalized = NormalizedInput(docs)
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    classified_df = fit_and_classify_quality(
        normalized.rows,
        labels_df,
        id_column=normalized.name("doc_id"),
        text_column=normalized.name("text"),
    )
    return normalized.with_results(classified_df.where("predicted = 1"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and recompute `n_chars`. Drop a document only if it had lines and all were removed."""
    normalized = NormalizedInput(docs)
    deduped_df = remove_repeated_lines(
        normalized.rows,
        id_column=normalized.name("doc_id"),
        text_column=normalized.name("text"),
    )
    updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    updates = {
        normalized.name(name): when(col("n_removed") > 0, value).otherwise(
            normalized[name]
        )
        for name, value in updates.items()
        if name in docs.columns
    }
    return normalized.with_results(
        deduped_df.where("n_removed < n_lines OR n_lines = 0").withColumns(updates)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Upsampled rows share the original id."""
    normalized = NormalizedInput(docs)
    columns = {"id_column": "doc_id", "text_column": "text", "source_column": "source"}
    return normalized.with_results(
        mix_sources(
            normalized.rows,
            **MIX_CONFIG,
            **{param: normalized.name(c) for param, c in columns.items()}
        )
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk of token ids a `sequence_id` and `offset`."""
    normalized = NormalizedInput(docs)
    texts_df = normalized.rows.select(
        normalized["doc_id"].alias("doc_id"), normalized["text"].alias("text")
    )
    return pack_best_fit(tokenize_documents(texts_df), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("source_mixing", mix_documents),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder of the tables")
    parser.add_argument("target", help="a new Parquet folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.source)).write.parquet(
        options.target
    )
