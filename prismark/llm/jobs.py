"""The text operators applied to whole tables: one function of (spark, data_dir) for each job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prismark.llm.decontamination import find_leaks
from prismark.llm.fuzzy_lines import repeated_lines
from prismark.llm.language_model import fit_language_model, text_probabilities
from prismark.llm.line_frequency import line_frequency_rules
from prismark.llm.middle_filling import fill_in_middle, output_digests, store_frames
from prismark.llm.ngram_jaccard import similar_documents
from prismark.llm.piece_encoding import encode, read_pieces
from prismark.llm.quality_classifier import document_statistics, fit_quality, quality_scores
from prismark.llm.repeated_passages import remove_repeated_passages
from prismark.llm.toxicity import fit_toxicity, toxicity_scores
from prismark.llm.web_archive import read_archive, write_archive
from prismark.llm.words import stored
from prismark.session import fresh_path, read_table


def remainder(key: str, parts: int) -> Column:
    """The id's fold: the CRC-32 of its text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are 90 % alike or more."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds in five."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(remainder("doc_id", 5) != 0))
    return toxicity_scores(docs, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six folds in seven."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_language_model(docs.where(remainder("doc_id", 7) != 2))
    return text_probabilities(docs, model).select(
        "doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("count_score").alias("base_score"),
        F.col("log_probability").alias("score"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and the verdict of the quality rules."""
    found = line_frequency_rules(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "frequent_lines")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with each benchmark item whose words it holds, up to a fifth of errors."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text.

    ``model_file`` may be left out if ``TOKENIZER_DIR`` names a folder with ``piece_bpe_32k.model``.
    """
    pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), pieces, decoded="decoded")
    return coded.select("doc_id", F.size(F.coalesce("pieces", F.array())).alias("n_pieces"), "pieces",
                        F.col("text").eqNullSafe(F.col("decoded")).alias("same"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that are like an earlier one."""
    return repeated_lines(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds in five."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    measured = stored(document_statistics(docs), "document-statistics")
    model = fit_quality(measured.join(labels.where(remainder("doc_id", 5) != 0), "doc_id"))
    return quality_scores(measured, model).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def filled_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for learning to fill in the middle, by four numbers drawn from a hash of its id."""
    docs = stored(store_frames(read_table(spark, data_dir, "documents").select("doc_id", "text")), "text-frames")
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]
    return output_digests(fill_in_middle(docs, draws)).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a web archive returns it, equal pages stored once."""
    folder = fresh_path(spark, "page-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages that an earlier document holds."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), min_words=13)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", "n_words", gone.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
