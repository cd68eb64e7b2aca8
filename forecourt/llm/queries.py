"""Run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality), `embeddings` (vec_id,
embedding) and `pages` (page_id, url, html). The substring deduplication queries report the SHA-256 of
each rewritten text, so two runs can be compared without storing a second copy of the corpus.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from forecourt.llm.grid_join import find_near_duplicate_vectors
from forecourt.llm.html_text import extract_text
from forecourt.llm.jaccard import jaccard_join
from forecourt.llm.lines import remove_repeated_lines
from forecourt.llm.mixing import plan_mix
from forecourt.llm.packing import pack_best_fit
from forecourt.llm.quality import classify_quality, fit_ranker, preferences_from_labels
from forecourt.llm.repeated_bytes import remove_repeated_bytes
from forecourt.llm.repeated_words import remove_repeated_words
from forecourt.llm.tokens import tokenize_to_pieces
from forecourt.sources.tables import table_path

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(source, name))


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the classifier's test split, the third of the corpus excluded from training."""
    return crc32(col(id_column).cast("string")) % 3 == 1


def fit_and_classify_quality(
    documents: DataFrame, labels: DataFrame, **columns: str
) -> DataFrame:
    """Fit a ranker on the labels that aren't held out, then classify all documents."""
    train_labels_df = labels.where(~is_held_out())
    ranker = fit_ranker(documents, preferences_from_labels(train_labels_df), **columns)
    return classify_quality(documents, ranker, reject=train_labels_df, **columns)


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_to_pieces(
        documents, tokenizer_file, SEQUENCE_TOKENS, end_id=0, word_by_word=True
    )


def suffix_array_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus and report per-document statistics."""
    return remove_repeated_bytes(
        read_corpus_table(spark, source), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus and report per-document statistics."""
    return remove_repeated_words(
        read_corpus_table(spark, source), window_words=20
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return remove_repeated_lines(read_corpus_table(spark, source)).select(
        "doc_id", "n_lines", "n_removed", "kept_text"
    )


def ngram_jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's class and link count at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join(read_corpus_table(spark, source)).select(
        "doc_id", "class_id", "n_links"
    )


def embedding_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's connected component and link count at a cosine similarity threshold of 0.95."""
    components_df = find_near_duplicate_vectors(
        read_corpus_table(spark, source, "embeddings"), threshold=0.95
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    documents = read_corpus_table(spark, source).select("doc_id", "text")
    scored_df = fit_and_classify_quality(
        documents, read_corpus_table(spark, source, "labels")
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's title and visible text."""
    return extract_text(read_corpus_table(spark, source, "pages")).select(
        "page_id", "url", "title", "text"
    )


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, including repeats."""
    plan_df = plan_mix(read_corpus_table(spark, source), **MIX_CONFIG)
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def best_fit_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences, with a checksum of its token ids."""
    pieces_df = tokenize_documents(read_corpus_table(spark, source), tokenizer_dir)
    metadata_df = pieces_df.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return pack_best_fit(metadata_df, SEQUENCE_TOKENS)


def _total_span_length(spans_column: str) -> Column:
    return aggregate(
        spans_column,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
