"""Removal of lines that repeat across documents, with an index of line hashes kept in levelled runs.

The index is a set of runs: tables of line hashes sorted by hash, each row with the number of
documents that hold the line and the largest ``doc_id`` among them. Documents come in batches of
falling ``doc_id``. A batch is merge-anti-joined with the runs, so lines already known to be
repeated are not recorded again, and the rest becomes a new run. When a level holds ``fan_in``
runs, they are merged into one run of the next level, so a batch meets few runs however many
batches came before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.llm.columns import let, lines, lower_ascii, packed, strip, unpacked, wide_hash
from tunestack.session import materialize

HASH = ["h1", "h2"]


class LineIndex:
    """Levelled sorted runs of (line hash, n_docs, keeper), where ``keeper`` is the largest doc_id."""

    def __init__(self, min_docs: int, fan_in: int = 4):
        self.min_docs, self.fan_in = min_docs, fan_in
        self.levels: list[list[DataFrame]] = []

    def add(self, doc_lines: DataFrame) -> None:
        """Record a batch of distinct (h1, h2, doc_id) rows; its doc_ids lie below those of earlier batches."""
        fresh = doc_lines.groupBy(*HASH).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
        for run in self.runs():
            fresh = fresh.join(run.filter(F.col("n_docs") >= self.min_docs), HASH, "left_anti")
        self._put(0, fresh)

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def repeated(self) -> DataFrame:
        """Lines found in at least ``min_docs`` documents, with the document that keeps them."""
        return self._merged(self.runs()).filter(F.col("n_docs") >= self.min_docs).select(*HASH, "keeper")

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*HASH).agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper"))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(materialize(run.sortWithinPartitions(*HASH), f"line-run-{level}"))
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merged(full))


def line_key(line: Column) -> Column:
    return lower_ascii(strip(line))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Remove lines that at least ``min_docs`` documents share, except from the largest doc_id holding them.

    Lines are compared without surrounding ASCII white space and ignoring the case of A-Z; those
    shorter than ``min_chars`` characters always stay. Returns every column of ``docs`` with the
    new ``text``, and ``n_lines`` (before) and ``n_dropped``. A null or empty text is one empty
    line and comes back empty. ``docs`` needs a unique, non-null ``doc_id``; an empty table gives
    an empty result. Other columns pass through, also if they are called like a helper column here.
    """
    base = packed(docs)
    keyed = F.transform(lines(F.col("text")), lambda line, i: let(line_key(line), lambda key: F.struct(
        i.alias("line"), (F.char_length(key) >= min_chars).alias("long"), wide_hash(key).alias("hash"))))
    found = base.select("doc_id", F.explode(F.filter(keyed, lambda x: x["long"])).alias("x")).select(
        "doc_id", "x.line", "x.hash.*")
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = sum((F.when(F.col("doc_id") <= F.lit(int(c)), 1).otherwise(0) for c in cuts), F.lit(0))
    found = materialize(found.withColumn("batch", batch), "doc-lines", partition_by=("batch",))

    index = LineIndex(min_docs)
    for i in range(len(cuts) + 1):
        index.add(found.filter(F.col("batch") == i).select(*HASH, "doc_id").distinct())
    repeated = materialize(index.repeated(), "repeated-lines")  # read anew, a hot line can be split in the join
    drops = found.join(repeated, HASH).filter(F.col("doc_id") != F.col("keeper")).groupBy("doc_id").agg(
        F.collect_list("line").alias("lines"))

    kept = let(lines(F.col("text")), lambda all_lines: F.struct(
        F.size(all_lines).cast("long").alias("n_lines"),
        F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("lines")),
            lambda i: all_lines[i]), "\n")).alias("text")))
    done = base.join(drops, "doc_id", "left").select(
        "doc_id", "rest", kept.alias("kept"), F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped"))
    return unpacked(done.select("*", "kept.*"), docs.columns, "n_lines", "n_dropped")
