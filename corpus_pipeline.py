"""From raw documents to packed training sequences: each stage works on what the one before it kept.

All stages but the last return the columns of ``documents``. :func:`run` writes each stage's result as
Parquet below the session's ``spark.checkpoint.dir`` and reads it again as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.columns import quoted, with_text
from tunestack.llm.line_dedup import drop_repeated_lines
from tunestack.llm.ngram_join import near_duplicate_groups
from tunestack.llm.packing import pack_documents
from tunestack.llm.quality import judge_quality
from tunestack.llm.suffix_dedup import drop_repeated_strings
from tunestack.session import materialize
from tunestack.sources.tables import read_table


def _bare(docs: DataFrame) -> DataFrame:
    """doc_id, text and source, the other columns in one struct: operators add columns that may have their names."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "source")]
    return docs.select("doc_id", "text", "source", F.struct(F.lit(0).alias("_"), *[docs[quoted(c)] for c in others]).alias("other_columns"))


def _documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from an operator's result for :func:`_bare`."""
    whole = changed.select(*[quoted(c) if c in ("doc_id", "text", "source") else F.col("other_columns")[c].alias(c) for c in docs.columns])
    return with_text(whole, F.col("text"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and lines that are common on their host."""
    return _documents(judge_quality(_bare(docs)).filter("kept"), docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave a line that three or more documents share in one of them only."""
    return _documents(drop_repeated_lines(_bare(docs)), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    firsts = near_duplicate_groups(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")


def drop_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove strings of 400 bytes that occur more than once."""
    return _documents(drop_repeated_strings(_bare(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_dedup", drop_strings),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
