"""Column expressions: missing values, text normalisation, exact money and
half-up percentages.

All of them are Spark built-ins composed into ``Column`` objects, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

#: Columns that give the arrival order of export lines: when the line was
#: ingested, then which file, then where in the file.
ARRIVAL = ("ingested_at", "source_file", "line_no")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(df: DataFrame, name: str, nan_is_missing: bool = True) -> Column:
    """True when ``name`` holds no value: NULL, '' for text, NaN for floats.

    A value of only spaces is present. The result is never NULL.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, StringType):
        return c.isNull() | (c == F.lit(""))
    if nan_is_missing and isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(df: DataFrame, name: str, nan_is_missing: bool = True) -> Column:
    return ~is_missing(df, name, nan_is_missing)


def normalized(c: Column | str) -> Column:
    """``lower(trim(c))``; trim strips U+0020 spaces only, so tabs stay."""
    return F.lower(F.trim(_col(c)))


def as_money(c: Column | str, scale: int = 2) -> Column:
    """A double amount as an exact decimal; NaN becomes NULL instead of failing."""
    c = _col(c)
    return F.when(~F.isnan(c), c.cast(f"decimal(18,{scale})"))


def money_to_double(c: Column) -> Column:
    return c.cast("double")


def line_total_expr(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Exact ``quantity * price`` in cents, as a decimal."""
    return _col(quantity).cast("decimal(10,0)") * as_money(price)


def _whole_units(c: Column) -> Column:
    """A count or a cent amount scaled to an exact whole number of cents."""
    return (c.cast("decimal(36,2)") * F.lit(100)).cast("decimal(38,0)")


def pct_half_up(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded half away from zero to two places.

    Computed in exact integer arithmetic on decimals, so no binary rounding
    creeps in; NULL when ``den`` is NULL or 0. ``num`` and ``den`` may be
    counts or exact decimal amounts with at most two decimals.
    """
    n = _whole_units(num)
    d = _whole_units(den)
    q = F.call_function("div", F.abs(n) * 20000 + F.abs(d), F.abs(d) * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, (sign * q) / F.lit(100.0))


def month_of(c: Column | str) -> Column:
    """Calendar month of a date as 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_month(ts: Column | str) -> Column:
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM")


def utc_midnight(day: Column | str) -> Column:
    """The instant at which a calendar date begins in UTC, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * 86400)


def arrival_order(descending: bool = False) -> list[Column]:
    cols = [F.col(c) for c in ARRIVAL]
    return [c.desc() for c in cols] if descending else [c.asc() for c in cols]


def repaired(c: Column | str, words: Sequence[str], distance: int = 2) -> Column:
    """``c``, or the only one of ``words`` that lies 1 to ``distance`` edits away from it.

    An edit inserts, removes or changes one character. Text that is near no
    word, near several, or equal to one with no other near it stays, as does
    NULL.
    """
    c = _col(c)
    edits = {w: F.levenshtein(c, F.lit(w), distance) for w in words}  # -1 when further away
    near = F.array_compact(F.array(*[F.when(n > 0, F.lit(w)) for w, n in edits.items()]))
    return F.when(F.size(near) == 1, near[0]).otherwise(c)


#: All characters that Unicode counts as white space.
UNICODE_SPACE = r"\p{IsWhite_Space}"


def composed(c: Column | str) -> Column:
    """Text in Unicode form NFC, so an accent is one character with its letter. Only text beyond ASCII is sent to Python."""
    @F.pandas_udf("string")
    def nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    c = _col(c)
    return F.when(c.rlike(r"[^\x00-\x7F]"), nfc(F.when(c.rlike(r"[^\x00-\x7F]"), c))).otherwise(c)


def trimmed(c: Column | str) -> Column:
    """Text without Unicode white space at its ends."""
    return F.regexp_replace(_col(c), f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def tidy_name(c: Column | str) -> Column:
    """A name in composed form with single spaces; NULL if nothing is left."""
    name = F.trim(F.regexp_replace(composed(c), f"{UNICODE_SPACE}+", " "))
    return F.when(name != "", name)


def tidy_phone(c: Column | str) -> Column:
    """A ten-digit phone number, with or without its country code 1, as +1 and ten digits; else NULL."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(_col(c).rlike(rf"^[0-9+\-.()\p{{IsWhite_Space}}]*$") & digits.rlike("^1?[0-9]{10}$"), F.concat(F.lit("+1"), F.right(digits, F.lit(10))))


def tidy_email(c: Column | str) -> Column:
    """An email address in lower case, if it has one @ with text before it and a dot after it; else NULL."""
    email = F.lower(trimmed(c))
    return F.when(email.rlike(rf"^[^@\p{{IsWhite_Space}}]+@[^@\p{{IsWhite_Space}}]*\.[^@\p{{IsWhite_Space}}]*$"), email)
