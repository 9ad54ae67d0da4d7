"""Date rules: parse mixed-format dates, compute ages and age bands.

Dates arrive as text in several layouts. Each layout is recognised by a regular
expression and its fields are assembled with ``try_make_timestamp_ntz``, which
returns null for impossible dates instead of failing under ANSI mode. The layouts
are mutually exclusive, so the first one that matches decides; only the
slash-separated day-month-year form falls back to day-first when month-first is
no valid date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from layercake.functions.text import strip_ws

# English three-letter month abbreviations, January first, for the 'Mon d, yyyy' layout.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# The instants a nanosecond timestamp can hold; parsed dates outside them become null.
EARLIEST_DATE = dt.date(1677, 9, 22)
LATEST_DATE = dt.date(2262, 4, 11)

# Accepted layouts, in the order they are tried, by the names reports use for them.
FORM_ISO = "yyyy-M-d"
FORM_ISO_SPACE_TIME = "yyyy-M-d H:m:s"
FORM_ISO_T_TIME = "yyyy-M-dTH:m:s"
FORM_SLASH_YMD = "yyyy/M/d"
FORM_MDY = "M/d/yyyy"
FORM_DMY = "d/M/yyyy"
FORM_COMPACT = "yyyyMMdd"
FORM_MONTH_NAME = "Mon d, yyyy"
FORMS = (
    FORM_ISO,
    FORM_ISO_SPACE_TIME,
    FORM_ISO_T_TIME,
    FORM_SLASH_YMD,
    FORM_MDY,
    FORM_DMY,
    FORM_COMPACT,
    FORM_MONTH_NAME,
)
UNPARSED = "unparsed"

_D = "[0-9]"
_RX_ISO = rf"^{_D}{{4}}-{_D}{{1,2}}-{_D}{{1,2}}$"
_RX_ISO_SPACE = rf"^{_D}{{4}}-{_D}{{1,2}}-{_D}{{1,2}} {_D}{{1,2}}:{_D}{{1,2}}:{_D}{{1,2}}$"
_RX_ISO_T = rf"^{_D}{{4}}-{_D}{{1,2}}-{_D}{{1,2}}T{_D}{{1,2}}:{_D}{{1,2}}:{_D}{{1,2}}$"
_RX_SLASH_YMD = rf"^{_D}{{4}}/{_D}{{1,2}}/{_D}{{1,2}}$"
_RX_SLASH_XYZ = rf"^{_D}{{1,2}}/{_D}{{1,2}}/{_D}{{4}}$"
_RX_COMPACT = rf"^{_D}{{8}}$"
_RX_MONTH_NAME = rf"^({'|'.join(MONTHS)}) {_D}{{1,2}}, {_D}{{4}}$"

# Band edges and labels of the age report. Ranges are left-closed, [lo, hi), while the
# labels read one higher after the first band, so age 10 is in '11-20' and age 100 in
# '101+'; the labels are part of the published report and are kept as they are. Ages
# below 0 or from 110 up have no band.
BAND_WIDTH = 10
BAND_LABELS = (
    "0-10",
    "11-20",
    "21-30",
    "31-40",
    "41-50",
    "51-60",
    "61-70",
    "71-80",
    "81-90",
    "91-100",
    "101+",
)

DEFAULT_AS_OF = "2025-04-10"


def _field(s: Column, sep: str, i: int) -> Column:
    """Field ``i`` of a value split on a one-character separator (-1 for the last)."""
    if i == 0:
        return F.substring_index(s, sep, 1)
    if i == -1:
        return F.substring_index(s, sep, -1)
    return F.substring_index(F.substring_index(s, sep, i + 1), sep, -1)


def _candidates(s: Column) -> list[tuple[str, Column, Column]]:
    """(form name, match condition, the value written as yyyy-M-d with its time of day) for each accepted layout.

    ``s`` is the stripped value. The regular expression only decides the layout; fields are cut
    with substring_index, which needs none.
    """

    def slash(*places: int) -> Column:
        return F.concat_ws("-", *[_field(s, "/", i) for i in places])

    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(s, 1, 3))
    return [
        (FORM_ISO, s.rlike(_RX_ISO), s),
        (FORM_ISO_SPACE_TIME, s.rlike(_RX_ISO_SPACE), s),
        (FORM_ISO_T_TIME, s.rlike(_RX_ISO_T), s),
        (FORM_SLASH_YMD, s.rlike(_RX_SLASH_YMD), slash(0, 1, -1)),
        (FORM_MDY, s.rlike(_RX_SLASH_XYZ), slash(-1, 0, 1)),
        (FORM_DMY, s.rlike(_RX_SLASH_XYZ), slash(-1, 1, 0)),
        (FORM_COMPACT, s.rlike(_RX_COMPACT), F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))),
        (FORM_MONTH_NAME, s.rlike(_RX_MONTH_NAME), F.concat_ws("-", _field(s, " ", -1), month_no.cast("string"), F.rtrim(_field(s, " ", 1), F.lit(",")))),
    ]


def _timestamp(text: Column) -> Column:
    """The timestamp of a value written as yyyy-M-d, or null where there is no such day or time."""
    return text.try_cast("timestamp_ntz")


def _in_range(ts: Column) -> Column:
    # Moments compare as they are; taking the day of each value first costs more than the comparison.
    start, end = (ntz(dt.datetime.combine(d, dt.time())) for d in (EARLIEST_DATE, LATEST_DATE + dt.timedelta(days=1)))
    return (ts >= start) & (ts < end)


def parse_stripped(s: Column) -> Column:
    """The timestamp of a stripped value, before the range check.

    All layouts share one conversion, which keeps the generated code small enough for the JVM to compile.
    """
    text = day_first = None
    for name, cond, value in _candidates(s):
        if name == FORM_DMY:
            day_first = F.when(cond, value)
        else:
            text = F.when(cond, value) if text is None else text.when(cond, value)
    return F.coalesce(_timestamp(text), _timestamp(day_first))


def in_range(ts: Column) -> Column:
    """A parsed timestamp, or null outside the nanosecond range."""
    return F.when(_in_range(ts), ts)


def date_coerce(c: Column) -> Column:
    """Parse a text date in any accepted layout to TIMESTAMP_NTZ; otherwise null.

    Outer white space is ignored. A time of day is kept, else midnight. Impossible
    dates, two-digit years, words and dates outside 1677-09-22 .. 2262-04-11 give null.
    As one expression it repeats the stripping in every branch; on a table,
    :func:`layercake.operators.cleaning.with_parsed_dates` computes each step once.
    """
    return in_range(parse_stripped(strip_ws(c)))


def form_of(original: Column, s: Column, parsed: Column) -> Column:
    """Layout name of a value, from its stripped text and date_coerce result."""
    out = F.when(original.isNull(), F.lit("null")).when(parsed.isNull(), F.lit(UNPARSED))
    for name, cond, value in _candidates(s):
        if name == FORM_MDY:
            out = out.when(cond & _timestamp(value).isNotNull(), F.lit(name))
        else:
            out = out.when(cond, F.lit(name))
    return out.otherwise(F.lit(UNPARSED))


def date_form(c: Column) -> Column:
    """Name of the layout under which date_coerce parses a value.

    'null' for a null value, 'unparsed' when date_coerce gives null.
    """
    return form_of(c, strip_ws(c), date_coerce(c))


def ntz(moment: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal: wall-clock time, independent of any time zone setting.

    ``F.lit(datetime)`` would make a session-time-zone TIMESTAMP from the Python
    process's zone; comparing that with TIMESTAMP_NTZ columns could shift day limits.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_date(as_of: str | dt.date | Column | None) -> Column:
    """The day an age is computed for, as a DATE column (today when None)."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return F.to_date(as_of)
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def age_years(birth: Column, as_of: str | dt.date | Column | None = DEFAULT_AS_OF) -> Column:
    """Completed years from a birth timestamp to as_of; the time of day is ignored.

    A birthday on as_of counts, a 29 February birth turns a year older on 1 March in
    other years, and a birth after as_of gives a negative age. Null stays null.
    """
    b = F.to_date(birth)
    ref = as_of_date(as_of)
    before_birthday = (F.month(ref) * 100 + F.dayofmonth(ref)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(ref) - F.year(b) - before_birthday.cast("int")).cast("int")


def age_band_index(age: Column, labels: tuple[str, ...] = BAND_LABELS, width: int = BAND_WIDTH) -> Column:
    """0-based band number of an age, or null outside [0, width * len(labels))."""
    return F.when((age >= 0) & (age < width * len(labels)), F.floor(age / width).cast("int"))


def age_band(age: Column, labels: tuple[str, ...] = BAND_LABELS, width: int = BAND_WIDTH) -> Column:
    """Label of the left-closed band holding an age; null outside the bands."""
    return F.get(F.array(*[F.lit(x) for x in labels]), age_band_index(age, labels, width))
