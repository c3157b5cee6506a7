"""Corpus jobs over a data folder: each takes the session and the folder and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.captures import capture_history, write_archives
from clickstar.llm.credentials import find_credentials, written
from clickstar.llm.decontamination import benchmark_leaks
from clickstar.llm.html_text import extract_main_text
from clickstar.llm.katz import score_documents
from clickstar.llm.languages import identify_languages
from clickstar.llm.line_frequency import line_frequency_verdicts
from clickstar.llm.near_duplicates import near_duplicates
from clickstar.llm.packing import pack_documents
from clickstar.llm.personal_data import find_personal_data
from clickstar.llm.phrases import mine_phrases
from clickstar.llm.site_quality import judge_documents
from clickstar.llm.token_alignment import align_tokenizers
from clickstar.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold enough text of their own, with the statistics behind it."""
    return line_frequency_verdicts(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, at 85 % of shared three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), _tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read their capture histories back."""
    folder = scratch_path(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), folder)
    return capture_history(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "history_range", "place"
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document; a tenth of them, by a checksum of the id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(_table(spark, data_dir, "documents"), held_out)


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of known forms and random strings in every document."""
    return find_credentials(_table(spark, data_dir, "documents")).select(
        "doc_id", *(F.expr(f"cast(size(filter(known, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(written("known").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every document."""
    return find_personal_data(_table(spark, data_dir, "documents")).select(
        "doc_id", *(F.expr(f"cast(size(filter(known, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(written("known").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good documents without toxic language, by text and by site."""
    return judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a quarter of them, by a checksum of the id, is kept out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_languages(_table(spark, data_dir, "documents"), held_out)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words of each language."""
    return mine_phrases(_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return align_tokenizers(_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))
