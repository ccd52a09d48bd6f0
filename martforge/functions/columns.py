"""Column expressions used across jobs. All are native Catalyst expressions, so they stay inside
whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact ISO day, nothing before or after it.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A plain decimal number: optional sign, digits with an optional fraction. No spaces, exponents, NaN or
# Infinity, which a bare cast would accept.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A whole number: optional sign and digits.
WHOLE_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
# Runs of ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_SPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"

# Money is summed exactly as decimals and rounded half up; this is wide enough for any realistic total.
MONEY = "decimal(30,6)"


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Trim U+0020 spaces only; tabs and other white space stay."""
    return F.trim(col_of(c))


def clean_upper(c: str | Column) -> Column:
    """Trim spaces and upper-case: names, cities, states and categories."""
    return F.upper(F.trim(col_of(c)))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so it never sorts above every number or poisons a sum."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def strict_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date only when it is exactly a valid `yyyy-MM-dd` day; anything else is NULL."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, fmt))


def decimal_or_null(c: str | Column) -> Column:
    """Text to double only when it is a plain decimal number."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), c.try_cast("double"))


def whole_or_null(c: str | Column, type_name: str = "int") -> Column:
    """Text to a whole number only when it is one (and fits the type)."""
    c = col_of(c)
    return F.when(c.rlike(WHOLE_TEXT_PATTERN), c.try_cast(type_name))


def money_product(quantity: str | Column, price: str | Column) -> Column:
    """quantity × price as an exact decimal; NULL when either is NULL or the price is NaN."""
    return col_of(quantity).cast("decimal(12,0)") * nan_to_null(price).cast(MONEY)


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half up. Decimals round exactly; doubles round on their shortest decimal form."""
    return F.round(col_of(c), scale)


def round_money(c: str | Column, scale: int = 2) -> Column:
    """Round an exact decimal sum half up and return it as a double."""
    return F.round(col_of(c), scale).cast("double")


# Operands of an exact quotient: 18 integer digits and 6 places leave the quotient 14 places, so rounding
# it afterwards rounds once (a wider operand makes Spark cut the quotient to 6 places first).
QUOTIENT_OPERAND = "decimal(24,6)"


def exact_ratio(num: str | Column, den: str | Column, scale: int = 4) -> Column:
    """num / den as decimals, rounded half up to `scale` places and returned as a double; NULL when den
    is 0 or NULL."""
    den = col_of(den).cast(QUOTIENT_OPERAND)
    return F.round(col_of(num).cast(QUOTIENT_OPERAND) / F.when(den != 0, den), scale).cast("double")


def tier(value: str | Column, tiers: Sequence[tuple[float, str]], default: str, strict: bool = False) -> Column:
    """First matching tier from the top: `value >= limit` (or `>` when strict) gives its label.
    NULL falls through to the default."""
    value = col_of(value)
    expr = None
    for limit, label in tiers:
        cond = value > limit if strict else value >= limit
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


TENURE_TIERS = [(365, "Loyal"), (180, "Regular")]  # tenure in days: Loyal, Regular, else New
SPEND_TIERS = [(200, "VIP"), (100, "Regular")]  # total spend: VIP, Regular, else Occasional
STATUS_VIP_ABOVE = 500  # spend strictly above this makes a member VIP, else Regular


def pct_change(new: str | Column, base: str | Column) -> Column:
    """(new - base) / base × 100; NULL when base is 0 or NULL."""
    new, base = col_of(new), col_of(base)
    return F.try_divide(new - base, base) * 100


def pct_share(part: str | Column, whole: str | Column) -> Column:
    """part / whole × 100; NULL when whole is 0."""
    return F.try_divide(col_of(part), col_of(whole)) * 100


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant in the (UTC) session zone."""
    return F.to_date(col_of(ts))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed seconds from start to end, fractions kept."""
    return (F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))) / 1_000_000


def embedded_timestamp(name: str | Column, fmt: str = "yyyyMMdd_HHmmss") -> Column:
    """The first `8 digits _ 6 digits` run of a name read as a timestamp; NULL when absent or invalid."""
    found = F.regexp_extract(col_of(name), r"([0-9]{8}_[0-9]{6})", 1)
    return F.when(found != "", F.try_to_timestamp(found, F.lit(fmt)))


def format_money(c: str | Column, decimals: int = 2) -> Column:
    """Currency text with thousands separators, rounded first so ties break half up."""
    return F.concat(F.lit("$"), F.format_number(F.round(col_of(c), decimals), decimals))


def format_pct(c: str | Column, decimals: int = 1) -> Column:
    """A share or change already in percent, as text with a percent sign (rounded half up first)."""
    return F.concat(F.format_number(F.round(col_of(c), decimals), decimals), F.lit("%"))


def pad_right(c: str | Column, width: int) -> Column:
    """Text padded with spaces to a fixed width, for aligned report lines."""
    return F.rpad(col_of(c), width, " ")


def join_values(c: str | Column, sep: str = ", ") -> Column:
    """Aggregate: the sorted distinct values of a group joined into one text."""
    return F.array_join(F.sort_array(F.collect_set(col_of(c))), sep)


def rows_to_json(*cols: str, keep_nulls: bool = False) -> Column:
    """Fold a group's rows into one JSON array of objects, sorted so the text is deterministic. Missing values
    are left out, or written as null."""
    return F.to_json(F.sort_array(F.collect_list(F.struct(*cols))), {"ignoreNullFields": str(not keep_nulls).lower()})


def date_parts(ts: str | Column) -> dict[str, Column]:
    """The day an instant falls on, and its day of month."""
    c = col_of(ts)
    return {"day_start": F.date_trunc("day", c), "day_of_month": F.dayofmonth(c)}


# Label formats for a logical date: the day, the compact day, a run-file stamp and an ISO instant.
DATE_LABEL_FORMATS = {
    "ds": "yyyy-MM-dd",
    "ds_nodash": "yyyyMMdd",
    "run_stamp": "yyyyMMdd_HHmmss",
    "ts": "yyyy-MM-dd'T'HH:mm:ssXXX",
}


def date_labels(ts: str | Column) -> dict[str, Column]:
    """Labels of a logical time: the day, the compact day, a run-file stamp and the ISO instant."""
    c = col_of(ts)
    return {name: F.date_format(c, fmt) for name, fmt in DATE_LABEL_FORMATS.items()}


def shift_days(d: str | Column, days: int) -> Column:
    """A date moved by whole days (previous day: -1, next day: 1)."""
    return F.date_add(col_of(d), days)


def minus_interval(ts: str | Column, days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    """An instant moved back by whole days, hours and minutes."""
    return col_of(ts) - F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes))


def fill_null(c: str | Column, default) -> Column:
    """The value, or a default where it is NULL."""
    return F.coalesce(col_of(c), F.lit(default))


def matches(c: str | Column, pattern: str, case_sensitive: bool = True) -> Column:
    """SQL wildcard match (`%`, `_`), with or without case."""
    c = col_of(c)
    return c.like(pattern) if case_sensitive else c.ilike(pattern)
