"""A plain-Python restatement of the feed row rules, used as the brute-force check in tests.

It works one record at a time with Python's own ``float``, ``repr`` and ``datetime``; the library
does the same work as Spark Column expressions.
"""

from __future__ import annotations

import datetime as dt
import math
import re

LAYOUTS = [
    ("Y-m-d", r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3)),
    ("d/m/Y", r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 2, 1)),
    ("m/d/Y", r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 1, 2)),
    ("d-m-Y", r"(\d{1,2})-(\d{1,2})-(\d{4})", (3, 2, 1)),
    ("Y/m/d", r"(\d{4})/(\d{1,2})/(\d{1,2})", (1, 2, 3)),
]
NUMERIC = [
    ("duration_ms", "must be > 0", lambda v: v <= 0),
    ("popularity", "out of range (0-100)", lambda v: not (0 <= v <= 100)),
    ("danceability", "out of range (0-1)", lambda v: not (0 <= v <= 1)),
    ("energy", "out of range (0-1)", lambda v: not (0 <= v <= 1)),
    ("instrumentalness", "out of range (0-1)", lambda v: not (0 <= v <= 1)),
    ("loudness", "out of range (-60 to 0 dBFS)", lambda v: not (-60 <= v <= 0)),
    ("tempo", "must be > 0", lambda v: v <= 0),
    ("key", "must be 0-11", lambda v: not math.isfinite(v) or int(v) not in range(0, 12)),
    ("mode", "must be 0 or 1", lambda v: not math.isfinite(v) or int(v) not in (0, 1)),
    ("stream_count", "must be >= 0", lambda v: v < 0),
]
FIT = [("duration_ms", "bigint"), ("stream_count", "bigint"), ("popularity", "smallint"), ("key", "smallint"),
       ("mode", "smallint"), ("danceability", "decimal(5,3)"), ("energy", "decimal(5,3)"),
       ("loudness", "decimal(6,2)"), ("instrumentalness", "decimal(7,4)"), ("tempo", "decimal(7,2)")]
TOKENS = ("0", "1", "true", "false", "True", "False")


def parse_date(raw: str):
    for name, pat, (yi, mi, di) in LAYOUTS:
        m = re.fullmatch(pat, raw, flags=re.ASCII)
        if not m:
            continue
        try:
            return name, dt.date(int(m.group(yi)), int(m.group(mi)), int(m.group(di)))
        except ValueError:
            continue
    return "unrecognized", None


def to_float(raw: str):
    try:
        return float(raw)
    except (ValueError, TypeError):
        return None


def fits(raw: str, t: str) -> bool:
    import decimal

    if t in ("bigint", "smallint"):
        if not re.fullmatch(r"[+-]?[0-9]+", raw):
            return False
        v = int(raw)
        lim = 2**63 if t == "bigint" else 2**15
        return -lim <= v < lim
    if not re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", raw):
        return False
    p, s = (int(x) for x in t[8:-1].split(","))
    q = decimal.Decimal(raw).quantize(decimal.Decimal(1).scaleb(-s), rounding=decimal.ROUND_HALF_UP)
    return len(q.as_tuple().digits) <= p or abs(q) < decimal.Decimal(10) ** (p - s)


def validate(rec: dict, today: dt.date) -> tuple[str | None, str | None]:
    """Returns (error_reason, iso date or original)."""
    def stripped(c):
        v = rec.get(c)
        return "" if v is None else v.strip()

    errors = []
    for c in ("track_id", "track_name", "artist_name"):
        if not stripped(c):
            errors.append(f"{c} is null or empty")
    raw = stripped("release_date")
    _, d = parse_date(raw)
    if d is None:
        errors.append(f"release_date unrecognized format: {raw}")
    else:
        if d > today:
            errors.append(f"release_date is in the future: {raw}")
        if d.year < 1900:
            errors.append(f"release_date unrealistic: {raw}")
    for c, stem, fails in NUMERIC:
        v = to_float(stripped(c)) if stripped(c) else None
        if v is None:
            errors.append(f"{c} is not numeric")
        elif fails(v):
            errors.append(f"{c} {stem}: {v!r}")
    if stripped("explicit") not in TOKENS:
        errors.append(f"explicit must be 0 or 1: {stripped('explicit')}")
    if not errors:
        for c, t in FIT:
            if not fits(stripped(c), t):
                errors.append(f"{c} does not fit {t}: {stripped(c)}")
    iso = d.isoformat() if d is not None else rec.get("release_date")
    return ("; ".join(errors) if errors else None), iso
