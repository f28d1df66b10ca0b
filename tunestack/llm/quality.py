"""Document quality from word statistics and from how common a document's lines are on its host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.llm.columns import WHITE, let, lines, lower_ascii, packed, strip, unpacked, wide_hash, words
from tunestack.session import materialize

SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_window_words(all_words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that occurs twice or more in the array."""
    starts = F.sequence(F.lit(0), F.size(all_words) - width)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[all_words[i + j] for j in range(width)]))

    def covered(sorted_windows: Column) -> Column:
        last = F.size(sorted_windows) - 1
        again = F.filter(sorted_windows, lambda x, i: (
            (F.when(i > 0, sorted_windows[i - 1]["h"]) == x["h"]).eqNullSafe(True)
            | (F.when(i < last, sorted_windows[i + 1]["h"]) == x["h"]).eqNullSafe(True)))
        places = F.array_sort(F.transform(again, lambda x: x["i"]))
        start = F.struct(F.lit(-width).alias("at"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda acc, at: F.struct(
            at.alias("at"), (acc["n"] + F.least(F.lit(width), at - acc["at"])).alias("n")), lambda acc: acc["n"])

    return F.when(F.size(all_words) <= width, 0).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(F.sort_array(F.transform(
            h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))), covered))))


def word_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long) of a text."""
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), repeated_window_words(w).alias("n_repeat_words")))
    full_lines = F.filter(lines(text), lambda line: strip(line) != "")
    dup_lines = let(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counts = {
        "n_words": lambda w: w["n_words"],
        "word_chars": lambda w: F.char_length(_without(text, WHITE)),
        "n_symbols": lambda w: F.char_length(text) - F.char_length(_without(text, SYMBOLS)),
        "n_dup_lines": lambda w: dup_lines,
        "n_repeat_words": lambda w: w["n_repeat_words"],
    }
    return let(of_words, lambda w: F.struct(*[f(w).cast("long").alias(name) for name, f in counts.items()]))


def judge_quality(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeat_percent: int = 50,
                  min_line_docs: int = 5, max_host_percent: int = 10, min_left_percent: int = 30) -> DataFrame:
    """Word statistics, a verdict and the text without lines that are common on the document's host.

    Lines are compared without surrounding ASCII white space and case of A-Z, by hash. A line is
    common when over ``max_host_percent`` percent of a host's documents hold it, and over
    ``min_line_docs``, since a few documents say little. Documents with the same text count once, so
    that copies don't make their lines common, and blank ones don't count. Common lines leave the
    text. A document is rejected when it has fewer than ``min_words`` words, when over
    ``max_repeat_percent`` percent of its words lie in repeated three-word windows, or when less than
    ``min_left_percent`` percent of its characters are left without the common lines.

    Pages of nothing but menus and footers therefore go, and so do pages that a host repeats with small changes.

    Returns every column of ``docs`` with the new ``text``, and the five statistics of
    :func:`word_statistics` for the text as it was, ``base_failed`` and ``kept``. A null text counts
    as empty; a null host is a host of its own; columns named like added ones are replaced.
    """
    base = packed(docs).withColumn("host", F.col("rest")[host])
    keyed = F.array_distinct(F.transform(F.filter(F.transform(lines(F.col("text")), strip), lambda x: x != ""),
                                         lambda x: wide_hash(lower_ascii(x))))
    found = materialize(base.select("host", F.xxhash64("text").alias("content"), F.inline(keyed)), "host-lines")
    per_host = found.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("host_docs"))
    common = found.select("host", "h1", "h2", "content").distinct().groupBy("host", "h1", "h2").agg(
        F.count(F.lit(1)).alias("line_docs")).filter(F.col("line_docs") > min_line_docs)
    common = common.join(per_host, common["host"].eqNullSafe(per_host["host"])).filter(
        F.col("line_docs") * 100 > F.col("host_docs") * max_host_percent).select(common["host"], "h1", "h2")
    # At most 100 / max_host_percent times as many lines as a host's documents have on average, so they can come to the
    # documents and texts stay where they are.
    per_host = materialize(common.groupBy("host").agg(F.collect_set(F.struct("h1", "h2")).alias("common")), "common-lines")
    of_host = per_host.select(F.col("host").alias("of_host"), "common")
    judged = base.join(of_host, base["host"].eqNullSafe(of_host["of_host"]), "left").withColumn("stats", word_statistics(F.col("text")))

    marked = F.transform(lines(F.col("text")), lambda line: F.struct(line.alias("line"), F.array_contains(
        F.col("common"), wide_hash(lower_ascii(strip(line)))).alias("common")))
    cleaned = let(marked, lambda all_lines: F.struct(
        F.array_join(F.transform(F.filter(all_lines, lambda x: ~x["common"]), lambda x: x["line"]), "\n").alias("text"),
        F.aggregate(all_lines, F.lit(0), lambda n, x: n + F.when(x["common"], F.char_length(strip(x["line"]))).otherwise(0)).alias("gone")))
    judged = judged.withColumn("cleaned", F.when(F.col("common").isNotNull(), cleaned))
    n_words, repeated, full = F.col("stats.n_words"), F.col("stats.n_repeat_words"), F.char_length("text")
    base_failed = (n_words < min_words) | (repeated * 100 > n_words * max_repeat_percent)
    gone = F.coalesce("cleaned.gone", F.lit(0))
    depleted = (gone > 0) & ((full - gone) * 100 < full * min_left_percent)
    judged = judged.select("doc_id", "rest", "stats.*", base_failed.alias("base_failed"), (~base_failed & ~depleted).alias("kept"),
                           F.coalesce("cleaned.text", "text").alias("text"))
    return unpacked(judged, docs.columns, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept")
