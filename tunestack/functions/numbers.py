"""Float-literal parsing, shortest float rendering and exact type-fit checks, as Column expressions.

Feed numbers arrive as text. A value is *numeric* when its stripped text is a decimal or exponent
float literal in the general programming-language sense: optional sign, digits with single
underscores between them, optional fraction and exponent, or ``inf``/``infinity``/``nan`` in any
case. Unicode decimal digits (Arabic-Indic, fullwidth, ...) count as digits. Error messages show
the parsed value in its shortest round-trip form (``150.0``, ``1e-05``, ``1e+16``, ``nan``).
"""

from __future__ import annotations

import unicodedata

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every non-ASCII Unicode decimal digit (category Nd) and the ASCII digit it stands for,
# generated from the Unicode database rather than listed.
_UNICODE_DIGITS = "".join(
    chr(c) for c in range(0x80, 0x110000) if unicodedata.decimal(chr(c), None) is not None
)
_ASCII_EQUIVALENTS = "".join(str(unicodedata.decimal(ch)) for ch in _UNICODE_DIGITS)

_DIGITPART = r"[0-9](?:_?[0-9])*"
_NUMBER = rf"(?:{_DIGITPART}(?:\.(?:{_DIGITPART})?)?|\.{_DIGITPART})"
FLOAT_LITERAL = rf"^(?:[+-]?{_NUMBER}(?:[eE][+-]?{_DIGITPART})?|[+-]?(?i:inf|infinity|nan))$"
ASCII_INTEGER = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(?:\.[0-9]*)?$"
ASCII_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

_MIN_NORMAL = 2.2250738585072014e-308


def ascii_digits(text: Column) -> Column:
    """Replace every Unicode decimal digit with its ASCII digit (pure-ASCII text is returned as is)."""
    return F.when(text.rlike(r"[^\x00-\x7f]"), F.translate(text, _UNICODE_DIGITS, _ASCII_EQUIVALENTS)).otherwise(text)


def float_literal_text(stripped: Column) -> Column:
    """Normalized ASCII literal (no underscores) when ``stripped`` is a float literal, else NULL.

    Written so the input appears once in the expression tree: the text is extracted whole by
    the literal pattern ('' when it does not match), underscores dropped, '' turned into NULL.
    """
    whole = F.regexp_extract(ascii_digits(stripped), FLOAT_LITERAL, 0)
    general = F.nullif(F.regexp_replace(whole, "_", ""), F.lit(""))
    # Fast path: a plain ASCII decimal (the usual case) is already its own normalized literal.
    return F.when(stripped.rlike(PLAIN_DECIMAL), stripped).otherwise(general)


def float_value(literal: Column) -> Column:
    """Double value of a normalized literal (as returned by :func:`float_literal_text`).

    The direct cast handles everything but a signed ``nan``, which is read as ``nan``.
    """
    signed_nan = F.lower(literal).isin("+nan", "-nan")
    return F.coalesce(literal.try_cast("double"), F.when(signed_nan, F.lit(float("nan"))))


def _strip_zeros(digits: Column) -> Column:
    return F.regexp_replace(digits, r"^0+|0+$", "")


def float_reprs(items: Sequence[tuple[str, Column, Column, Column]]) -> Column:
    """``map<name, text>``: shortest round-trip renderings (``150.0``, ``-1e-05``, ``1e+16``, ``nan``).

    ``items`` holds ``(name, literal, value, when)``: a normalized literal from
    :func:`float_literal_text`, its double value, and the condition under which the value must be
    rendered (typically "fails its rule"). Only those entries are rendered, inside array
    lambdas, so a valid row pays for an empty array and the generated code stays small.

    When the literal has at most 15 significant digits and a normal magnitude, its own digits
    are the shortest form; other values use the digits of the JVM's double-to-text conversion.
    """
    arr = F.array(*[F.struct(F.lit(n).alias("name"), lit.alias("lit"), v.alias("v"), w.alias("w"))
                    for n, lit, v, w in items])
    todo = F.filter(arr, lambda x: F.coalesce(x["w"], F.lit(False)))

    def first(x):
        lit, v = x["lit"], x["v"]
        unsigned = F.regexp_replace(lit, r"^[+-]", "")
        sig_len = F.length(_strip_zeros(F.regexp_replace(F.regexp_extract(unsigned, r"^([0-9.]*)", 1), r"\.", "")))
        use_text = (sig_len <= 15) & (F.abs(v) >= F.lit(_MIN_NORMAL)) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
        special = (
            F.when(F.isnan(v), F.lit("nan"))
            .when(v == F.lit(float("inf")), F.lit("inf"))
            .when(v == F.lit(float("-inf")), F.lit("-inf"))
            .when(v == F.lit(0.0), F.when(lit.startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
        )
        src = F.when(use_text, unsigned).otherwise(F.abs(v).cast("string"))
        return F.struct(x["name"].alias("name"), special.alias("special"), src.alias("src"), (v < F.lit(0.0)).alias("neg"))

    def second(x):
        mant = F.regexp_extract(x["src"], r"^([0-9]*\.?[0-9]*)", 1)
        return F.struct(
            x["name"].alias("name"), x["special"].alias("special"), x["neg"].alias("neg"),
            F.regexp_extract(mant, r"^([0-9]*)", 1).alias("int"),
            F.concat(F.regexp_extract(mant, r"^([0-9]*)", 1), F.regexp_extract(mant, r"\.([0-9]*)$", 1)).alias("digits"),
            F.coalesce(F.regexp_extract(x["src"], r"[eE]([+-]?[0-9]+)$", 1).try_cast("int"), F.lit(0)).alias("exp"),
        )

    def third(x):
        lead = F.length(x["digits"]) - F.length(F.regexp_replace(x["digits"], r"^0+", ""))
        return F.struct(
            x["name"].alias("name"), x["special"].alias("special"), x["neg"].alias("neg"),
            _strip_zeros(x["digits"]).alias("sig"),
            (F.length(x["int"]) - F.lit(1) - lead + x["exp"]).alias("e"),
        )

    def fourth(x):
        sig, e = x["sig"], x["e"]
        rest = F.substring(sig, e + F.lit(2), F.lit(1 << 20))
        fixed_pos = F.concat(F.rpad(sig, e + F.lit(1), F.lit("0")), F.lit("."),
                             F.when(rest == F.lit(""), F.lit("0")).otherwise(rest))
        fixed_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - F.lit(1)), sig)
        sci = F.concat(
            F.substring(sig, 1, 1),
            F.when(F.length(sig) > 1, F.concat(F.lit("."), F.substring(sig, F.lit(2), F.lit(1 << 20)))).otherwise(F.lit("")),
            F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(e).cast("string"), 2, "0"),
        )
        body = F.when((e >= 0) & (e < 16), fixed_pos).when((e < 0) & (e >= -4), fixed_neg).otherwise(sci)
        rendered = F.concat(F.when(x["neg"], F.lit("-")).otherwise(F.lit("")), body)
        return F.struct(x["name"].alias("key"), F.coalesce(x["special"], rendered).alias("value"))

    staged = F.transform(F.transform(F.transform(F.transform(todo, first), second), third), fourth)
    return F.map_from_entries(staged)


def fits_integer(stripped: Column, spark_type: str) -> Column:
    """True when the text is an optionally signed ASCII integer within ``spark_type``'s range."""
    return stripped.rlike(ASCII_INTEGER) & stripped.try_cast(spark_type).isNotNull()


def fits_decimal(stripped: Column, spark_type: str) -> Column:
    """True when the text is a finite ASCII decimal that fits ``spark_type`` after half-up rounding."""
    return stripped.rlike(ASCII_DECIMAL) & stripped.try_cast(spark_type).isNotNull()
