"""Column expressions and table reads shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return and space.
WHITE = " \t\n\x0b\f\r"
WORD_GAP = r"[ \x09-\x0D]+"


def whole_text(docs: DataFrame) -> Column:
    """The text of a document, a null one counting as empty."""
    return F.coalesce(docs["text"], F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def strip(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE))


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, all other characters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def words(text: Column) -> Column:
    """Words between ASCII white space; an empty array for a text without one."""
    return let(strip(text), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.split(t, WORD_GAP, -1)))


def wide_hash(text: Column) -> Column:
    """A 128-bit hash as a struct (h1, h2) of longs."""
    return F.struct(F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text, ``n_chars`` following it; columns and their order stay."""
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else out


def quoted(name: str) -> str:
    """A column's name as one that may hold dots."""
    return "`" + name.replace("`", "``") + "`"


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text (null counting as empty) and all other columns of ``docs`` in the struct ``rest``.

    Helper columns added later then can't clash with columns of ``docs``.
    """
    rest = [docs[quoted(c)] for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", whole_text(docs).alias("text"), F.struct(F.lit(0).alias("_"), *rest).alias("rest"))


def unpacked(rows: DataFrame, columns: list[str], *new: str | Column) -> DataFrame:
    """The given columns of a :func:`packed` table and ``new`` ones, which replace those of the same name."""
    added = rows.select(*new).columns
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c)
                         for c in columns if c not in added], *new)
