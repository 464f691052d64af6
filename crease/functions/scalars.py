"""Scalar column functions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRORE = 10_000_000.0
MICROS_PER_MINUTE = 60_000_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_to_int(text) -> Column:
    """Integer value of text made only of ASCII digits; NULL otherwise or on overflow."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def clean_score(score) -> Column:
    """A highest score such as ``101*`` as the integer 101; NULL when unreadable."""
    return digits_to_int(F.regexp_replace(_col(score), r"\*", ""))


def is_not_out(score) -> Column:
    """Whether a highest score carries the not-out star; NULL for NULL."""
    return _col(score).contains("*")


def figure_part(figures, n: int) -> Column:
    """Part 1 or 2 of ``a/b`` bowling figures, split at the first ``/``, as an integer.

    A missing or non-integer part is NULL; ``-`` and NULL figures give NULL.
    """
    f = _col(figures)
    pos = F.instr(f, "/")
    if n == 1:
        part = F.substring_index(f, "/", 1)
    else:
        part = F.when(pos > 0, f.substr(pos + 1, F.lit(1 << 30)))
    return F.when(part.rlike(r"^-?[0-9]+$"), part.try_cast("int"))


def overs_to_balls(overs) -> Column:
    """Overs read as a plain decimal times six, rounded half up: 45.3 gives 272."""
    return F.round(_col(overs) * F.lit(6), 0).cast("int")


def safe_ratio(num, den, scale: float = 1.0) -> Column:
    """``num / den * scale`` as a double; NULL when either part is NULL or ``den`` is 0."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    value = n / d
    if scale != 1.0:
        value = value * F.lit(scale)
    return F.when(d != 0, value)


def fold_case(name) -> Column:
    return F.lower(_col(name))


def player_id(name) -> Column:
    """Stable id of a spelling: lower-case hex SHA-256 of its UTF-8 bytes."""
    return F.sha2(_col(name), 256)


def duration_minutes(start, end) -> Column:
    """Signed minutes from ``start`` to ``end``, fractional to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_MINUTE)


def route_key(pickup, dropoff) -> Column:
    """The route ``PU_DO``; NULL when either zone is NULL."""
    return F.concat(_col(pickup).cast("string"), F.lit("_"), _col(dropoff).cast("string"))


def within_band(difference, lo: float = 50_000.0, hi: float = 20_000_000.0) -> Column:
    """Whether ``|difference|`` lies in the inclusive band ``[lo, hi]``."""
    return F.abs(_col(difference)).between(F.lit(lo), F.lit(hi))


def equal_width_bucket(x, lo: float, hi: float, bins: int) -> Column:
    """``floor((x - lo) / (hi - lo) * bins) + 1`` inside ``[lo, hi)``; 0 below; bins + 1 above."""
    v = _col(x).cast("double")
    inside = (F.floor((v - F.lit(float(lo))) / F.lit(float(hi - lo)) * F.lit(float(bins))) + 1).cast("int")
    return (F.when(v < F.lit(float(lo)), F.lit(0))
            .when(v >= F.lit(float(hi)), F.lit(bins + 1))
            .otherwise(inside))


def year_token(file_name) -> Column:
    """The third ``_``-separated token of a file name, up to its first ``.``, as an integer."""
    token = F.try_element_at(F.split(_col(file_name), "_"), F.lit(3))
    stem = F.substring_index(token, ".", 1)
    return F.when(stem.rlike(r"^-?[0-9]+$"), stem.try_cast("int"))
