"""Column expressions used across the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  Exponents, NaN and Infinity are not numbers here.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# 1970-01-05 was a Monday; business days are counted from it.
_MONDAY = "1970-01-05"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(name: Column | str, key: Column | str) -> Column:
    """The stored name, else the key when the name is NULL."""
    return F.coalesce(col_of(name), col_of(key))


def signing_year(ts: Column | str = "co_datesigned") -> Column:
    """Calendar year of a zone-less timestamp."""
    return F.year(col_of(ts))


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places, ties to even, as NumPy does."""
    scale = float(10 ** digits)
    return F.rint(col_of(x).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_divide(a: Column | str, b: Column | str, default: float = 0.0) -> Column:
    """``a / b`` as double, ``default`` when ``b`` is zero, NULL when either is NULL."""
    num, den = col_of(a).cast("double"), col_of(b).cast("double")
    return F.when(den == 0, F.lit(default).cast("double")).otherwise(num / den)


def ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as double, NULL when ``b`` is zero or NULL."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def parse_number(text: Column | str, strict: bool = False, strip: str = "$,") -> Column:
    """Read decimal text as a double after trimming blanks and removing ``strip``.

    Lenient mode turns empty or non-numeric text into NULL.  Strict mode raises
    an error for such text, so a bad value fails the job.
    """
    cleaned = F.trim(col_of(text))
    if strip:
        cleaned = F.regexp_replace(cleaned, "[" + "".join("\\" + ch for ch in strip) + "]", "")
    is_number = cleaned.rlike(DECIMAL_TEXT)
    if strict:
        return F.when(col_of(text).isNull(), F.lit(None).cast("double")).when(
            is_number, cleaned.cast("double")
        ).otherwise(F.raise_error(F.concat(F.lit("not a number: "), cleaned)).cast("double"))
    return F.when(is_number, cleaned.cast("double"))


def coerce(x: Column | str, dtype: str, default=None) -> Column:
    """Lenient cast: failures become NULL, or ``default`` when one is given."""
    cast = col_of(x).try_cast(dtype)
    return cast if default is None else F.coalesce(cast, F.lit(default).cast(dtype))


def _weekdays_before(days_from_monday: Column) -> Column:
    # Monday-to-Friday days among the first ``days_from_monday`` days counted from that Monday.
    d = days_from_monday
    return F.floor(d / F.lit(7)) * 5 + F.least(F.pmod(d, F.lit(7)), F.lit(5))


def business_days(start: Column | str, end: Column | str) -> Column:
    """Monday-to-Friday dates from start to end, both included; 0 when reversed.

    Closed form over day numbers, so no calendar table and no per-row loop.
    Time of day is ignored; NULL when either end is NULL.
    """
    s = F.datediff(F.to_date(col_of(start)), F.lit(_MONDAY).cast("date"))
    e = F.datediff(F.to_date(col_of(end)), F.lit(_MONDAY).cast("date"))
    count = _weekdays_before(e + 1) - _weekdays_before(s)
    return F.greatest(F.lit(0), count).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start to end (negative when reversed), time of day ignored."""
    return F.datediff(F.to_date(col_of(end)), F.to_date(col_of(start))).cast("int")


def _plain(x: Column, digits: int) -> Column:
    # Correctly rounded fixed-point text without thousands separators.
    return F.regexp_replace(F.format_number(x, digits), ",", "")


def money_label(x: Column | str, currency: str = "USD") -> Column:
    """``$1,234.50`` for dollars, otherwise ``1,234.50 EUR``."""
    text = F.format_number(col_of(x).cast("double"), 2)
    if currency == "USD":
        return F.concat(F.lit("$"), text)
    return F.concat(text, F.lit(" " + currency))


def compact_money(x: Column | str) -> Column:
    """``$1.2B``, ``$3.4M``, ``$12K`` or ``$999``; negatives are never shortened."""
    v = col_of(x).cast("double")
    return (
        F.when(v >= 1e9, F.concat(F.lit("$"), _plain(v / 1e9, 1), F.lit("B")))
        .when(v >= 1e6, F.concat(F.lit("$"), _plain(v / 1e6, 1), F.lit("M")))
        .when(v >= 1e3, F.concat(F.lit("$"), _plain(v / 1e3, 0), F.lit("K")))
        .when(v.isNotNull(), F.concat(F.lit("$"), F.format_number(v, 0)))
    )


def compact_count(x: Column | str) -> Column:
    """``1.2M``, ``3.4K`` or ``999`` for counts."""
    v = col_of(x).cast("double")
    return (
        F.when(v >= 1e6, F.concat(_plain(v / 1e6, 1), F.lit("M")))
        .when(v >= 1e3, F.concat(_plain(v / 1e3, 1), F.lit("K")))
        .when(v.isNotNull(), F.format_number(v, 0))
    )


def percent_label(x: Column | str, is_ratio: bool = False, digits: int = 1) -> Column:
    """Percentage text; a ratio is multiplied by 100 first."""
    v = col_of(x).cast("double")
    if is_ratio:
        v = v * 100.0
    return F.concat(_plain(v, digits), F.lit("%"))


def duration_label(seconds: Column | str) -> Column:
    """Seconds below a minute, minutes below an hour, else hours; one decimal."""
    s = col_of(seconds).cast("double")
    return (
        F.when(s < 60, F.concat(_plain(s, 1), F.lit("s")))
        .when(s < 3600, F.concat(_plain(s / 60.0, 1), F.lit("m")))
        .when(s.isNotNull(), F.concat(_plain(s / 3600.0, 1), F.lit("h")))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from start to end as double."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)).cast("double") / 1e6


def timestamp_label(ts: Column | str) -> Column:
    return F.date_format(col_of(ts), "yyyy-MM-dd HH:mm:ss")


def mask(x: Column | str, mask_char: str = "*", visible: int = 4) -> Column:
    """Keep ``visible`` characters at each end; mask short values entirely.

    Lengths count Unicode code points, so the masked value keeps the original
    length.  NULL stays NULL.
    """
    v = col_of(x)
    n = F.length(v)
    hidden = F.lit(mask_char)
    full = F.repeat(hidden, n)
    if visible <= 0:
        return full
    middle = F.repeat(hidden, n - F.lit(2 * visible))
    partial = F.concat(F.substring(v, 1, visible), middle, F.substring(v, -visible, visible))
    return F.when(n <= 2 * visible, full).otherwise(partial)


def match_rank(x: Column | str, term: str) -> Column:
    """0 when the lower-case value equals the lower-case term, 1 for a prefix, 2 otherwise.

    NULL when the value does not contain the term.  The term is literal: ``%``
    and ``_`` have no special meaning.
    """
    low = F.lower(col_of(x))
    t = F.lower(F.lit(term))
    return (
        F.when(low == t, F.lit(0))
        .when(low.startswith(t), F.lit(1))
        .when(low.contains(t), F.lit(2))
    )


def word_array(text: Column | str) -> Column:
    """Lower-case words of a text: maximal runs of Unicode letters and digits."""
    # Lower-casing can add marks (as for a dotted capital I), so the text is split before.
    words = F.filter(F.split(col_of(text), r"[^\p{L}\p{N}]+"), lambda w: w != F.lit(""))
    return F.array_distinct(F.transform(words, F.lower))


def term_array(terms: Iterable[str]) -> Column:
    """Distinct lower-case search terms as an array literal."""
    items = [F.lit(t) for t in terms]
    if not items:
        return F.array().cast("array<string>")
    return F.array_distinct(F.transform(F.array(*items), lambda t: F.lower(t)))


def bucket_label(x: Column | str, bounds: list[tuple[float | None, float | None, str]]) -> Column:
    """Label a value by the first inclusive ``(lo, hi, label)`` range it falls in."""
    v = col_of(x)
    expr = None
    for lo, hi, label in bounds:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def compact_number(x: Column | str, decimals: int = 1) -> Column:
    """``1.2B``, ``3.4M``, ``5.6K`` at a chosen precision; smaller values as they are."""
    v = col_of(x).cast("double")
    return (
        F.when(v >= 1e9, F.concat(_plain(v / 1e9, decimals), F.lit("B")))
        .when(v >= 1e6, F.concat(_plain(v / 1e6, decimals), F.lit("M")))
        .when(v >= 1e3, F.concat(_plain(v / 1e3, decimals), F.lit("K")))
        .when(v.isNotNull(), _plain(v, decimals))
    )


def lookup(x: Column | str, mapping: dict, default=None) -> Column:
    """Map a value through a small literal dictionary; ``default`` when absent or NULL.

    For mappings that grow with the data, join a lookup table instead.
    """
    if not mapping:
        return F.lit(default)
    table = F.create_map(*[F.lit(v) for item in mapping.items() for v in item])
    found = F.try_element_at(table, col_of(x))
    return found if default is None else F.coalesce(found, F.lit(default))
