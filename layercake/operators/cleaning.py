"""Landing and cleaning: bronze from raw lines, cleaned bronze, completeness filter."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.sources.errors import MissingColumnsError
from layercake.functions import dates, text
from layercake.operators.sketch import split_by_list
from layercake.sources.tables import TEXT_COLUMNS

KEY = "email"
REQUIRED_COLUMNS = ("name", "email", "date_of_birth", "signup_date", "subscription_status")
COMPLETE_COLUMNS = ("email", "name", "date_of_birth")


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Fail before any work when a required column is absent (names compared exactly)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def drop_replays(raw: DataFrame, id_col: str = "row_id") -> DataFrame:
    """One row per arrival id; only rows whose id may occur twice are shuffled, so the others stay in landing order."""
    repeated = raw.groupBy(id_col).count().where("count > 1").select(id_col)
    once, perhaps_more = split_by_list(raw, id_col, repeated)
    return once.unionByName(perhaps_more.dropDuplicates([id_col]))


def land_bronze(raw: DataFrame, text_columns: Iterable[str] = TEXT_COLUMNS, dedupe: bool = True) -> DataFrame:
    """Bronze: one row per arrival id, missing-value tokens turned into null.

    Replayed copies repeat the whole row, arrival id included, so keeping one row per
    ``row_id`` drops them while the lines of a re-sent file (new ids) stay. Nothing is
    trimmed, re-cased or parsed. ``dedupe=False`` skips the search for copies for
    consumers that exact copies cannot change, such as the per-e-mail merge.
    """
    present = [c for c in text_columns if c in raw.columns]
    rows = drop_replays(raw) if dedupe else raw
    return rows.withColumns({c: text.null_tokens_to_null(F.col(c)) for c in present})


def fence(df: DataFrame, column: str) -> DataFrame:
    """Pass ``column`` through a one-row-per-row generator so later filters stay above it.

    Catalyst pushes a filter such as ``email IS NOT NULL`` down through projections by
    inlining the expression that computed the column, and a filter gets no common
    subexpression elimination; for the nested e-mail steps that means dozens of
    copies of the normalisation per row. A filter on a generator's output cannot move
    below the generator, so the steps run once, in their projection.
    """
    return df.select(
        *[F.explode(F.array(F.col(c))).alias(c) if c == column else F.col(c) for c in df.columns]
    )


def with_clean_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Run the four e-mail steps as successive projections of one column.

    Separate projections keep one copy of each step in the plan; nesting them in one
    expression would repeat the normalisation in every branch of the later steps.
    The result is fenced (see :func:`fence`) so filters on it are not pushed back in.
    """
    for step in text.EMAIL_STEPS:
        df = df.withColumn(column, step(F.col(column)))
    return fence(df, column)


# Column -> rule applied by clean_columns.
DEFAULT_RULES: Mapping[str, Callable[[Column], Column]] = {
    "name": text.name_normalize,
}
DATE_COLUMNS = ("date_of_birth", "signup_date")


def with_parsed_dates(df: DataFrame, columns: Iterable[str] = DATE_COLUMNS, form_suffix: str | None = None) -> DataFrame:
    """Parse text date columns in place (see dates.date_coerce), one step per projection.

    The stripped value and the parsed timestamp each get a projection, so each is
    computed once per row instead of once per branch of the layout choice.
    With ``form_suffix``, a column ``<name><suffix>`` also names each value's layout.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df
    df = df.withColumns({f"_s_{c}": text.strip_ws(F.col(c)) for c in cols})
    df = df.withColumns({f"_p_{c}": dates.parse_stripped(F.col(f"_s_{c}")) for c in cols})
    df = df.withColumns({f"_p_{c}": dates.in_range(F.col(f"_p_{c}")) for c in cols})
    if form_suffix is not None:
        df = df.withColumns(
            {
                f"{c}{form_suffix}": dates.form_of(F.col(c), F.col(f"_s_{c}"), F.col(f"_p_{c}"))
                for c in cols
            }
        )
    df = df.withColumns({c: F.col(f"_p_{c}") for c in cols})
    return df.drop(*[f"_{k}_{c}" for c in cols for k in "sp"])


def clean_columns(
    bronze: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = DEFAULT_RULES,
    email_column: str | None = "email",
    date_columns: Iterable[str] = DATE_COLUMNS,
) -> DataFrame:
    """Apply each column's rule in one pass; other columns are left untouched.

    E-mails go through the four e-mail steps, dates are parsed, and every other
    column named in ``rules`` gets its rule. No row is added, merged or dropped.
    """
    df = bronze
    if email_column and email_column in df.columns:
        df = with_clean_email(df, email_column)
    df = with_parsed_dates(df, date_columns)
    return df.withColumns({c: rule(F.col(c)) for c, rule in rules.items() if c in df.columns})


def drop_incomplete(df: DataFrame, required: Iterable[str] = COMPLETE_COLUMNS) -> DataFrame:
    """Keep rows whose required columns are all non-null; the empty name counts as present."""
    return df.dropna(how="any", subset=list(required))


def with_age(df: DataFrame, as_of=dates.DEFAULT_AS_OF, birth: str = "date_of_birth") -> DataFrame:
    """Add ``age``: completed years from the birth date to as_of."""
    return df.withColumn("age", dates.age_years(F.col(birth), as_of))
