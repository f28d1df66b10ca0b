"""Ready-to-run jobs over a folder of tables: each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm import fingerprints, line_dedup, quality
from tunestack.llm.bpe import encode_and_decode
from tunestack.llm.langid import identify_languages
from tunestack.llm.lexical import search_documents
from tunestack.llm.ngram_join import near_duplicate_groups
from tunestack.llm.packing import pack_documents
from tunestack.llm.suffix_dedup import drop_repeated_strings
from tunestack.llm.token_files import token_file_round_trip
from tunestack.llm.toxicity import score_toxicity
from tunestack.llm.vector_codes import compress_vectors
from tunestack.sources.tables import read_table


def _tokenizer(folder: str | None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of each document after removal of lines shared by three or more documents."""
    done = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of each document and whether the quality rules keep it."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")).drop(
        "text", "source")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winnowed fingerprints of each document and an edited version, and how alike they are."""
    return fingerprints.fingerprint_edits(read_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents written to seekable files, described as read back from them."""
    return token_file_round_trip(read_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents' tokens packed into sequences of 2048."""
    return pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts and the digest of each document after removal of 400-byte strings that occur again."""
    return drop_repeated_strings(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of word 5-grams of 0.75 or more."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def byte_bpe(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's token ids in a multilingual vocabulary and of the text decoded from them."""
    ranks = _tokenizer(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    return encode_and_decode(read_table(spark, tables_dir, "documents"), ranks)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the ``labels`` table."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each text of the ``benchmark`` table best by their terms."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all vectors of the ``embeddings`` table, with their errors."""
    return compress_vectors(read_table(spark, tables_dir, "embeddings"))
