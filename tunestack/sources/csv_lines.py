"""RFC 4180 CSV parsing of files stored as physical lines (file_name, line_no, text).

Records may span lines inside quoted fields. For each physical line it is known how it ends if it
begins inside a quoted field and if it doesn't; which of the two holds follows from the lines before
it, by blocked running sums and maxima (no file is ever held whole by one task). Single-line records, the vast majority, are parsed where they are; only the lines of
multi-line records are grouped. Columns are bound to the header by name.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.operators.sequences import running_sum
from tunestack.session import materialize

BOM = "﻿"
# One CSV field after a comma: a quoted field (quotes doubled inside) or an unquoted run without
# commas. The record gets a comma in front, so that an empty first field is matched like any other.
_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'


# A whole field after its comma, and the rest of a quoted field that an earlier line opened. A quote
# inside an unquoted field is an ordinary character.
_WHOLE_FIELD = r',(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
_QUOTE_END = r'^(?:[^"]++|"")*+"[^,]*+'


def _left_open(fields: Column) -> Column:
    """Whether the last of the fields, each after a comma, is a quoted one without its closing quote."""
    return F.regexp_replace(fields, _WHOLE_FIELD, "") != ""


def split_fields(record: Column) -> Column:
    """Raw field texts of one CSV record (still quoted)."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)


def unquote_fields(raw_fields: Column) -> Column:
    """Unquote each field; an empty unquoted field becomes NULL, a quoted empty one stays ''."""
    def one(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - F.lit(2)), '""', '"')
        return F.when(quoted, inner).when(f == F.lit(""), F.lit(None).cast("string")).otherwise(f)
    return F.transform(raw_fields, one)


def clean_lines(lines: DataFrame, file_col: str = "file_name", line_col: str = "line_no", text_col: str = "text") -> DataFrame:
    """Drop the carriage return ending each physical line and a byte-order mark opening line 1."""
    text = F.regexp_replace(F.col(text_col), "\r$", "")
    text = F.when(F.col(line_col) == 1, F.regexp_replace(text, f"^{BOM}", "")).otherwise(text)
    return lines.select(F.col(file_col).alias("file_name"), F.col(line_col).alias("line_no"), text.alias("text"),
                        (F.col(line_col) == 1).alias("is_header"),
                        F.col(text_col).startswith(BOM).alias("has_bom"))


def headers(cleaned: DataFrame) -> DataFrame:
    """One row per file: header names from line 1 and whether it opened with a byte-order mark."""
    head = cleaned.filter("is_header")
    return head.select("file_name", "has_bom", F.split(F.col("text"), ",", -1).alias("header"))


def records(cleaned: DataFrame, block_lines: int = 1 << 16) -> DataFrame:
    """Data records per file: (file_name, record_no, line_no of its first line, record text, raw field list)."""
    text = F.col("text")
    after_quote = F.regexp_replace(text, _QUOTE_END, "")
    data = cleaned.filter(~F.col("is_header")).select(
        "file_name", "line_no", "text", _left_open(F.concat(F.lit(","), text)).alias("opens"),
        (~text.rlike(_QUOTE_END) | _left_open(after_quote)).alias("stays_open"))
    # A line that ends alike from either state settles it; one that ends otherwise than it began turns it.
    turned = running_sum(data.withColumn("turn", (F.col("opens") & ~F.col("stays_open")).cast("long")),
                         ["file_name"], "line_no", "turn", "turns", block_lines, inclusive=False)
    settled = F.when(F.col("opens") == F.col("stays_open"),
                     F.col("line_no") * 2 + (F.col("opens").cast("long") + F.col("turns")) % 2).otherwise(0)
    known = running_sum(turned.withColumn("settled", settled), ["file_name"], "line_no", "settled", "last_settled",
                        block_lines, inclusive=False, largest=True)
    marked = known.withColumn("starts", (F.col("turns") + F.col("last_settled")) % 2 == 0).select(
        "file_name", "line_no", "text", "starts",
        F.when(F.col("starts"), ~F.col("opens")).otherwise(~F.col("stays_open")).alias("ends_balanced"),
    ).withColumn("start_flag", F.col("starts").cast("long"))
    # Each running sum reads its rows twice, so without a copy the steps above would be planned and run many times over.
    marked = materialize(marked, "marked-lines")
    numbered = running_sum(marked, ["file_name"], "line_no", "start_flag", "record_no", block_lines)
    single = numbered.filter(F.col("starts") & F.col("ends_balanced")) \
        .select("file_name", "record_no", "line_no", F.col("text").alias("record"))
    # Lines of multi-line records: their opening line (quote left open) and continuation lines.
    multi_lines = numbered.filter(~(F.col("starts") & F.col("ends_balanced")))
    multi = multi_lines.groupBy("file_name", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts")) \
        .select("file_name", "record_no", F.col("parts")[0]["line_no"].alias("line_no"),
                F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("record"))
    out = single.unionByName(multi)
    return out.withColumn("raw_fields", split_fields(F.col("record")))


def bind_by_header(recs: DataFrame, heads: DataFrame, columns: Sequence[str], optional_last: str | None = None) -> DataFrame:
    """Attach header-bound values; flag records whose field count does not fit the header.

    A record is accepted when it has as many fields as the header, or one fewer when the
    header's last column is ``optional_last`` (that value is then NULL).
    """
    joined = recs.join(heads, "file_name")
    n_fields = F.size("raw_fields")
    n_head = F.size("header")
    accepted = (n_fields == n_head)
    if optional_last is not None:
        accepted = accepted | ((n_fields == n_head - 1) & (F.element_at("header", -1) == F.lit(optional_last)))
    values = unquote_fields(F.col("raw_fields"))
    bound = [
        F.when(F.array_position("header", c) > 0,
               F.try_element_at(values, F.array_position("header", c).cast("int"))).alias(c)
        for c in columns
    ]
    return joined.select("file_name", F.col("record_no").cast("bigint"), "line_no", "record", n_fields.cast("int").alias("field_count"),
                         n_head.cast("int").alias("expected_count"), accepted.alias("accepted"), *bound)


def number_lines(raw: DataFrame) -> DataFrame:
    """Physical lines as Spark's text source reads them (file_name, text), with their line_no.

    A line's position comes from ``monotonically_increasing_id`` (split index in the high bits, row
    index within the split in the low bits), which is deterministic for a given file layout; line
    numbers are then a blocked running count per file with one block per split, so no file is held
    by one task.
    """
    placed = raw.select("file_name", "text", F.monotonically_increasing_id().alias("__pos"), F.lit(1).alias("__one"))
    numbered = running_sum(placed, ["file_name"], "__pos", "__one", "line_no", block_rows=1 << 33)
    return numbered.select("file_name", F.col("line_no").cast("bigint"), "text")


def read_lines(spark, path: str) -> DataFrame:
    """Physical lines of the text files under ``path`` as (file_name, line_no, text)."""
    # Only a line feed ends a line: a carriage return may stand inside a quoted field.
    return number_lines(spark.read.text(path, lineSep="\n").select(F.input_file_name().alias("file_name"), F.col("value").alias("text")))


def scan_csv_files(spark, path: str, columns: Sequence[str], optional_last: str | None = None) -> DataFrame:
    """Header CSV files under ``path`` parsed record by record and bound to each file's header by name.

    Returns the bound records with ``accepted`` telling whether the field count fits the header.
    """
    cleaned = clean_lines(read_lines(spark, path))
    return bind_by_header(records(cleaned), headers(cleaned), columns, optional_last)
