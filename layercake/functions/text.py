"""Text rules for names, e-mail addresses and missing-value tokens.

Every rule is a ``Column -> Column`` expression built from Spark's own string
functions, so it runs in the JVM next to the scan rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that Python's str.strip() removes, which the cleaning rules strip from
# both ends of a value: U+0009 to U+000D, U+001C to U+0020, U+0085, U+00A0, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F, U+3000. Spark's trim() only removes
# the ASCII space, so the set is passed to btrim() explicitly.
WHITESPACE = "".join(
    chr(c)
    for c in [
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ]
)

# Values that landing treats as missing: the empty field and pandas' default NA tokens.
# Matching is exact: case and surrounding spaces count.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Provider words, in the order they are tried, before which a missing '@' is put back.
PROVIDERS = ("example", "gmail", "hotmail", "outlook", "yahoo")

# An address already ends in a top-level suffix when it ends in a dot and two or more
# ASCII letters. (?d) makes '$' treat only '\n' as a line end, as Python's re does.
SUFFIX_PATTERN = r"(?d)\.[a-zA-Z]{2,}$"
DEFAULT_SUFFIX = ".com"

# A well-formed address: ASCII local part, one '@', a host and a suffix of two or more
# letters. Consecutive dots are allowed. \z anchors at the very end of the value.
ADDRESS_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"


def strip_ws(c: Column) -> Column:
    """Remove every character of WHITESPACE from both ends; inner characters stay.

    Trimming by a set of characters is slow, and most values have nothing to trim, so their ends are looked at first.
    """
    white = F.lit(WHITESPACE)
    outer = white.contains(F.substring(c, 1, 1)) | white.contains(F.substring(c, -1, 1))
    return F.when(outer, F.btrim(c, white)).otherwise(c)


def null_tokens_to_null(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """A value exactly equal to a missing-value token becomes null; all else is kept."""
    return F.when(~c.isin(*tokens), c)


def name_normalize(c: Column) -> Column:
    """Strip outer white space of any kind and lower-case by full Unicode rules.

    A value of white space only becomes the empty string, not null.
    """
    return F.lower(strip_ws(c))


def email_normalize(c: Column) -> Column:
    """First e-mail step: the same strip and lower-case as names."""
    return F.lower(strip_ws(c))


def email_repair_at(c: Column, providers: tuple[str, ...] = PROVIDERS) -> Column:
    """Put back a missing '@' before the first provider word (in list order) found.

    Every occurrence of that word gets an '@', so a repeated provider word yields an
    address that validation later rejects. Values holding '@' or no provider word, and
    nulls, are unchanged.
    """
    out = F.when(c.contains("@"), c)
    for p in providers:
        out = out.when(c.contains(p), F.replace(c, F.lit(p), F.lit("@" + p)))
    return out.otherwise(c)


def email_repair_suffix(c: Column, suffix: str = DEFAULT_SUFFIX) -> Column:
    """Append a suffix unless the value already ends in a dot and two or more letters."""
    return F.when(c.rlike(SUFFIX_PATTERN), c).otherwise(F.concat(strip_ws(c), F.lit(suffix)))


def email_validate(c: Column) -> Column:
    """Keep a well-formed ASCII address; anything else becomes null."""
    return F.when(c.rlike(ADDRESS_PATTERN), c)


def email_domain(c: Column) -> Column:
    """The text after the '@' of a cleaned address (which holds exactly one)."""
    return F.substring_index(c, "@", -1)


EMAIL_STEPS = (email_normalize, email_repair_at, email_repair_suffix, email_validate)


def email_clean(c: Column) -> Column:
    """The whole e-mail chain as one nested expression.

    Handy for a single value column. On a table prefer
    :func:`layercake.operators.cleaning.with_clean_email`, which applies the steps as
    successive projections so each step is computed once.
    """
    for step in EMAIL_STEPS:
        c = step(c)
    return c
