"""Jalali (solar Hijri) date text -> Gregorian zone-less timestamps, as column expressions.

The conversion is integer arithmetic on the 33-year leap cycle, so it stays
inside whole-stage codegen; no Python runs per row.

    year_start(y)  = 365*(y-1) + (8*y + 21) div 33      days from the epoch of the calendar
    month_start(m) = 31*(m-1) for m <= 7, else 30*(m-1) + 6
    unix_day       = year_start(y) + month_start(m) + d - 492269
    leap(y)        = (25*y + 11) mod 33 < 8
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Persian (U+06F0-06F9) and Arabic-Indic (U+0660-0669) digits, folded to ASCII 0-9.
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
ASCII_DIGITS = "0123456789"

# Persian month names, months 1 to 12.
MONTH_NAMES = [
    "فروردین",
    "اردیبهشت",
    "خرداد",
    "تیر",
    "مرداد",
    "شهریور",
    "مهر",
    "آبان",
    "آذر",
    "دی",
    "بهمن",
    "اسفند",
]

QUOTE_TIME = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?$"
CLOCK_TIME = r"^(\d{1,2}):(\d{1,2})$"


def fold_digits(text: Column) -> Column:
    """Persian and Arabic-Indic digits -> ASCII digits."""
    return F.translate(text, PERSIAN_DIGITS + ARABIC_INDIC_DIGITS, ASCII_DIGITS * 2)


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _days_in_month(year: Column, month: Column) -> Column:
    leap = F.pmod(year * 25 + 11, F.lit(33)) < 8
    return (
        F.when(month <= 6, 31)
        .when(month <= 11, 30)
        .when(leap, 30)
        .otherwise(29)
    )


def _valid_date(year: Column, month: Column, day: Column) -> Column:
    return (
        year.isNotNull()
        & month.between(1, 12)
        & (day >= 1)
        & (day <= _days_in_month(year, month))
    )


def _unix_day(year: Column, month: Column, day: Column) -> Column:
    year_start = (year - 1) * 365 + F.floor((year * 8 + 21) / 33).cast("int")
    month_start = F.when(month <= 7, (month - 1) * 31).otherwise((month - 1) * 30 + 6)
    return year_start + month_start + day - 492269


def jalali_timestamp(
    year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column | None = None
) -> Column:
    """Gregorian timestamp_ntz for Jalali parts, or null when any part is out of range.

    Seconds are checked (0-59) when given but dropped from the result.
    """
    valid = (
        _valid_date(year, month, day)
        & hour.between(0, 23)
        & minute.between(0, 59)
    )
    if second is not None:
        valid = valid & (second.isNull() | second.between(0, 59))
    midnight = F.date_from_unix_date(_unix_day(year, month, day)).cast("timestamp_ntz")
    at_minute = F.timestamp_add("MINUTE", hour * 60 + minute, midnight)
    return F.when(valid, at_minute)


def gregorian_to_jalali(day: Column) -> tuple[Column, Column, Column]:
    """(year, month, day) of the Jalali date of a Gregorian `date` column."""
    n = F.unix_date(day) + 492268
    year = F.floor((n * 33 + 3) / 12053).cast("int") + 1
    year_start = (year - 1) * 365 + F.floor((year * 8 + 21) / 33).cast("int")
    k = n - year_start
    month = F.when(k < 216, F.floor(k / 31) + 1).otherwise(F.floor((k - 6) / 30) + 1).cast("int")
    month_start = F.when(month <= 7, (month - 1) * 31).otherwise((month - 1) * 30 + 6)
    return year, month, (k - month_start + 1).cast("int")


def quote_event_time(text: Column) -> Column:
    """'Y/M/D H:M[:S]' Jalali text -> Gregorian timestamp_ntz at the minute; invalid -> null.

    One full-match test, then one split into the numeric parts.
    """
    t = F.trim(fold_digits(text))
    parts = F.split(t, "[/ :]")

    def part(i: int) -> Column:
        return _int(F.get(parts, i))

    return F.when(
        t.rlike(QUOTE_TIME),
        jalali_timestamp(part(0), part(1), part(2), part(3), part(4), part(5)),
    )


# A written date: an optional first weekday word, then weekday, day, month name,
# year, separator and 'H:M', separated by white space.  Six or seven tokens match
# in exactly one way, because tokens are maximal runs of non-space characters.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_TOK = r"[^\p{IsWhite_Space}\x{1C}-\x{1F}]+"
WRITTEN_DATE = (
    rf"^{_WS}*(?:{_TOK}{_WS}+)?{_TOK}{_WS}+({_TOK}){_WS}+({_TOK}){_WS}+({_TOK}){_WS}+{_TOK}{_WS}+({_TOK}){_WS}*$"
)


def news_event_time(text: Column) -> Column:
    """Written Jalali date -> Gregorian timestamp_ntz; unreadable -> null.

    Six white-space separated tokens: weekday, day, month name, year, separator,
    'H:M'.  With seven the first is dropped (a two-word weekday).  Neither the
    weekday nor the separator is checked.
    """
    folded = fold_digits(text)

    def part(i: int) -> Column:
        return F.regexp_extract(folded, WRITTEN_DATE, i)

    day_t, month_t, year_t, clock_t = part(1), part(2), part(3), part(4)
    months = F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(m), F.lit(i))])
    month = F.try_element_at(months, month_t)
    readable = (
        folded.rlike(WRITTEN_DATE)
        & day_t.rlike(r"^\d{1,2}$")
        & year_t.rlike(r"^\d{4}$")
        & clock_t.rlike(CLOCK_TIME)
        & month.isNotNull()
    )
    return F.when(
        readable,
        jalali_timestamp(
            _int(year_t),
            month,
            _int(day_t),
            _int(F.regexp_extract(clock_t, CLOCK_TIME, 1)),
            _int(F.regexp_extract(clock_t, CLOCK_TIME, 2)),
        ),
    )


def _staged(df: DataFrame, out: str, ok: Column, parts: Column, n: int, build) -> DataFrame:
    """Split each text once into hidden part columns, then build `out` from them.

    Catalyst does not inline an expensive expression referenced more than once
    into a projection, but it does inline everything into a filter it pushes
    down.  `out` is therefore produced by a one-row generator: predicates on a
    generator's output stay above it, so a later filter on `out` neither
    re-parses the text nor moves the parse below a repartition.
    """
    tmp = f"__{out}_parts"
    staged = df.withColumns({f"{tmp}_ok": ok, tmp: parts})
    staged = staged.withColumns({f"{tmp}{i}": F.get(F.col(tmp), i) for i in range(n)})
    value = F.when(F.col(f"{tmp}_ok"), build([F.col(f"{tmp}{i}") for i in range(n)]))
    result = staged.select("*", F.inline(F.array(F.struct(value.alias(out)))))
    return result.drop(f"{tmp}_ok", tmp, *[f"{tmp}{i}" for i in range(n)])


def add_quote_event_time(df: DataFrame, src: str = "time", out: str = "ts") -> DataFrame:
    """Adds `out`: `quote_event_time` of column `src`, parsing each text once."""
    t = F.trim(fold_digits(F.col(src)))

    def build(p):
        return jalali_timestamp(_int(p[0]), _int(p[1]), _int(p[2]), _int(p[3]), _int(p[4]), _int(p[5]))

    return _staged(df, out, F.coalesce(t.rlike(QUOTE_TIME), F.lit(False)), F.split(t, "[/ :]"), 6, build)


def add_news_event_time(df: DataFrame, src: str = "time", out: str = "ts") -> DataFrame:
    """Adds `out`: `news_event_time` of column `src`, matching each text once."""
    folded = fold_digits(F.col(src))
    parts = F.split(F.regexp_replace(folded, WRITTEN_DATE, "$1\t$2\t$3\t$4"), "\t")
    months = F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(m), F.lit(i))])

    def build(p):
        day_t, month_t, year_t, clock_t = p
        month = F.try_element_at(months, month_t)
        readable = (
            day_t.rlike(r"^\d{1,2}$") & year_t.rlike(r"^\d{4}$") & clock_t.rlike(CLOCK_TIME) & month.isNotNull()
        )
        clock = F.split(clock_t, ":")
        return F.when(
            readable,
            jalali_timestamp(_int(year_t), month, _int(day_t), _int(F.get(clock, 0)), _int(F.get(clock, 1))),
        )

    return _staged(df, out, F.coalesce(folded.rlike(WRITTEN_DATE), F.lit(False)), parts, 4, build)
