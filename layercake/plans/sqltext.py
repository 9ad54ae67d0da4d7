"""DuckDB SQL fragments that state the cleaning rules independently of Spark.

Queries keep DuckDB SQL beside their code, built from these fragments, so that
tests can run the same question through DuckDB over the same Parquet tables and
compare. The fragments restate the rules; they share no code with the Spark side.
"""

from __future__ import annotations

from layercake.functions.text import NULL_TOKENS, PROVIDERS, WHITESPACE


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


WS = q(WHITESPACE)
# The same characters as a regular-expression class body, for RE2 patterns.
WHITESPACE_CLASS = "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE)
TOKENS = ", ".join(q(t) for t in NULL_TOKENS)
TEXT = ("name", "email", "date_of_birth", "signup_date", "subscription_status")


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def norm(x: str) -> str:
    return f"lower({strip(x)})"


def repair_at(x: str) -> str:
    arms = " ".join(f"WHEN contains({x}, {q(p)}) THEN replace({x}, {q(p)}, {q('@' + p)})" for p in PROVIDERS)
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN contains({x}, '@') THEN {x} {arms} ELSE {x} END)"


def repair_suffix(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN regexp_matches({x}, '\\.[a-zA-Z]{{2,}}$') THEN {x} "
        f"ELSE {strip(x)} || '.com' END)"
    )


def validate(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}') THEN {x} END)"


def email_clean(x: str) -> str:
    return validate(repair_suffix(repair_at(norm(x))))


def _mk(y: str, m: str, d: str, hh: str = "0", mi: str = "0", ss: str = "0") -> str:
    parts = ", ".join(f"TRY_CAST({p} AS INTEGER)" for p in (y, m, d, hh, mi, ss))
    return f"try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {parts}), '%Y-%m-%d %H:%M:%S')"


def _date_arms(x: str) -> list[tuple[str, str, str]]:
    s = strip(x)
    months = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

    def sp(sep: str, i: int) -> str:
        return f"split_part({s}, {q(sep)}, {i})"

    def dt(i: int) -> str:
        return f"string_split_regex({s}, '[-T :]')[{i}]"

    def words(i: int) -> str:
        return f"string_split_regex({s}, ',? ')[{i}]"

    return [
        ("yyyy-M-d", f"regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')", _mk(sp("-", 1), sp("-", 2), sp("-", 3))),
        (
            "yyyy-M-d H:m:s",
            f"regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')",
            _mk(dt(1), dt(2), dt(3), dt(4), dt(5), dt(6)),
        ),
        (
            "yyyy-M-dTH:m:s",
            f"regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')",
            _mk(dt(1), dt(2), dt(3), dt(4), dt(5), dt(6)),
        ),
        ("yyyy/M/d", f"regexp_full_match({s}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')", _mk(sp("/", 1), sp("/", 2), sp("/", 3))),
        ("M/d/yyyy", f"regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')", _mk(sp("/", 3), sp("/", 1), sp("/", 2))),
        ("d/M/yyyy", f"regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')", _mk(sp("/", 3), sp("/", 2), sp("/", 1))),
        ("yyyyMMdd", f"regexp_full_match({s}, '[0-9]{{8}}')", _mk(f"substr({s}, 1, 4)", f"substr({s}, 5, 2)", f"substr({s}, 7, 2)")),
        (
            "Mon d, yyyy",
            f"regexp_full_match({s}, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{1,2}}, [0-9]{{4}}')",
            _mk(words(3), f"list_position({months}, {words(1)})", words(2)),
        ),
    ]


def date_parse(x: str) -> str:
    """Parsed timestamp before the range check."""
    arms = _date_arms(x)
    out = []
    for name, cond, ts in arms:
        if name == "d/M/yyyy":
            continue
        if name == "M/d/yyyy":
            dmy = next(t for n, _, t in arms if n == "d/M/yyyy")
            ts = f"coalesce({ts}, {dmy})"
        out.append(f"WHEN {cond} THEN {ts}")
    return "(CASE " + " ".join(out) + " END)"


def in_range(p: str) -> str:
    """A parsed timestamp column kept only inside the nanosecond range."""
    return f"(CASE WHEN CAST({p} AS DATE) BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN {p} END)"


def date_coerce(x: str) -> str:
    return in_range(date_parse(x))


def date_form(x: str) -> str:
    arms = _date_arms(x)
    out = [f"WHEN {x} IS NULL THEN 'null'", f"WHEN {date_coerce(x)} IS NULL THEN 'unparsed'"]
    for name, cond, ts in arms:
        if name == "M/d/yyyy":
            out.append(f"WHEN {cond} AND {ts} IS NOT NULL THEN {q(name)}")
        else:
            out.append(f"WHEN {cond} THEN {q(name)}")
    return "(CASE " + " ".join(out) + " ELSE 'unparsed' END)"


def age(x: str, as_of: str = "2025-04-10", as_of_sql: str | None = None) -> str:
    a = as_of_sql or f"DATE '{as_of}'"
    b = f"CAST({x} AS DATE)"
    return (
        f"CAST(year({a}) - year({b}) - CASE WHEN month({a}) * 100 + day({a}) < month({b}) * 100 + day({b}) "
        f"THEN 1 ELSE 0 END AS INTEGER)"
    )


BAND_LABELS_SQL = "['0-10','11-20','21-30','31-40','41-50','51-60','61-70','71-80','81-90','91-100','101+']"


def band(x: str) -> str:
    return f"(CASE WHEN {x} >= 0 AND {x} < 110 THEN {BAND_LABELS_SQL}[CAST(floor({x} / 10) AS INTEGER) + 1] END)"


def band_index(x: str) -> str:
    return f"(CASE WHEN {x} >= 0 AND {x} < 110 THEN CAST(floor({x} / 10) AS INTEGER) END)"


BANDS_CTE = (
    "bands AS (SELECT i - 1 AS band_index, " + BAND_LABELS_SQL + "[i] AS age_group FROM range(1, 12) t(i))"
)

BRONZE_CTE = (
    "bronze AS (SELECT row_id, file_id, line_no, landed_at, "
    + ", ".join(f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in TEXT)
    + " FROM (SELECT DISTINCT ON (row_id) * FROM raw_users ORDER BY row_id))"
)

EMAIL_STEPS_CTE = (
    "email_steps AS (SELECT *, " + validate("e_suffix") + " AS e_clean FROM ("
    "SELECT *, " + repair_suffix("e_at") + " AS e_suffix FROM ("
    "SELECT *, " + repair_at("e_norm") + " AS e_at FROM ("
    "SELECT *, " + norm("email") + " AS e_norm, " + date_parse("date_of_birth") + " AS dob_p, "
    + date_parse("signup_date") + " AS signup_p FROM bronze))))"
)

CLEANED_CTE = (
    "cleaned AS (SELECT row_id, file_id, line_no, landed_at, "
    f"{norm('name')} AS name, e_clean AS email, "
    f"{in_range('dob_p')} AS date_of_birth, {in_range('signup_p')} AS signup_date, "
    "subscription_status FROM email_steps)"
)

MERGED_CTE = (
    "merged AS (SELECT arg_min(row_id, row_id) AS row_id, arg_min(file_id, row_id) AS file_id, "
    "arg_min(line_no, row_id) AS line_no, arg_min(landed_at, row_id) AS landed_at, "
    "arg_min(name, row_id) FILTER (WHERE name IS NOT NULL) AS name, email, "
    "arg_min(date_of_birth, row_id) FILTER (WHERE date_of_birth IS NOT NULL) AS date_of_birth, "
    "arg_min(signup_date, row_id) FILTER (WHERE signup_date IS NOT NULL) AS signup_date, "
    "arg_min(subscription_status, row_id) FILTER (WHERE subscription_status IS NOT NULL) AS subscription_status "
    "FROM cleaned WHERE email IS NOT NULL GROUP BY email)"
)


def silver_cte(as_of: str = "2025-04-10") -> str:
    return (
        "silver AS (SELECT row_number() OVER (ORDER BY signup_date ASC NULLS LAST, row_id) AS position, "
        "row_id, file_id, line_no, landed_at, name, email, date_of_birth, signup_date, subscription_status, "
        f"{age('date_of_birth', as_of)} AS age FROM merged WHERE name IS NOT NULL AND date_of_birth IS NOT NULL)"
    )


SILVER_CTES = ", ".join([BRONZE_CTE, EMAIL_STEPS_CTE, CLEANED_CTE, MERGED_CTE, silver_cte()])
CLEANED_CTES = ", ".join([BRONZE_CTE, EMAIL_STEPS_CTE, CLEANED_CTE])


def addresses(table: str) -> str:
    """The rows of a table with their cleaned e-mail as ``address``."""
    steps = f"SELECT *, {norm('email')} AS e1 FROM {table}"
    for i, step in enumerate((repair_at, repair_suffix, validate), 1):
        steps = f"SELECT *, {step(f'e{i}')} AS {f'e{i + 1}' if i < 3 else 'address'} FROM ({steps})"
    return f"({steps})"
