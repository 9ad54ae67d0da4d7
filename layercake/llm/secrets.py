"""Secrets in texts: known credential formats, and values in credential contexts that are hard to guess.

Whether "password: ..." is followed by a real secret or by a plain word shows in the number
of guesses an attacker would need. A dynamic programme finds the cheapest way to cut the
value into words, dates, repeats, keyboard walks and brute-force spans; values that cost
10**12 guesses or more are reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.words import map_texts, text_blocks

#: Kind, pattern, the group whose length counts, and its least length. In the order of the report.
FORMATS = (
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
#: Values in a credential context: after a name and a sign, or between user name and host of an address.
#: A quoted value goes up to its closing quote; others may hold commas and semicolons that don't end a field.
CONTEXT = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_-]?key|auth[_-]?key|private[_-]?key)["']?[ \t]*(?::|=>?)[ \t]*"""
    r"""(?:"([^"\r\n]{6,})"|'([^'\r\n]{6,})'|["']?((?:[^\s"'<>,;]|[,;](?!\s|\Z|["']|[\w.-]+[ \t]*[:=])){6,}))"""
    r"""|://[^\s:/@]+:([^\s/@]{6,})@""",
    re.ASCII,
)
#: One fast pass that rules most texts out. It matches wherever any pattern above does.
ANY = r"(?i:pass|pwd|secret|token|credential|key)(?i:word|wd|phrase|code|s)?[\"']?[ \t]*[:=]|AKIA[A-Z0-9]|[0-9a-f]{16}|://[^\s:/@]+:[^\s/@]+@"

GUESSES = 12.0
#: The longest span that is tried as a word, date or keyboard walk. Repeats may be longer; two of their units fit in.
SPAN = 24
#: Words that attackers try first, most frequent first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master", "secret",
    "root", "user", "guest", "test", "changeme", "default", "example", "token", "summer", "winter",
    "spring", "autumn", "love", "hello", "football", "baseball", "princess", "sunshine", "shadow", "iloveyou",
    "null", "none", "true", "false", "your", "value", "string", "required", "hidden", "redacted",
)
_RANK = {w: math.log10(i + 2) for i, w in enumerate(COMMON_WORDS)}
#: Rows of keys as they lie beside each other.
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])([-/.])(?:0?[1-9]|1[0-2])\2(?:19|20)?\d\d|(?:19|20)\d\d")
_WORD_LIKE = re.compile(r"(?!.*[^aeiouy]{5})(?=.*[aeiouy])[a-z]{3,}")


@lru_cache(maxsize=4096)
def _brute_cost(part: str) -> float:
    """log10 of the guesses for one span by brute force over the kinds of characters in it."""
    size = 10 * any(c.isdigit() for c in part) + 26 * any(c.islower() for c in part) + 26 * any(c.isupper() for c in part)
    size += 33 * any(not c.isalnum() for c in part)
    return len(part) * math.log10(max(size, 10))


@lru_cache(maxsize=4096)
def _span_cost(part: str) -> float:
    """log10 of the guesses for one span as a word, date, keyboard walk or by brute force."""
    lower = part.lower()
    cost = _brute_cost(part)
    capitals = 0.0 if part == lower else 0.5 if part in (lower.upper(), lower.capitalize()) else 0.3 * len(part)
    if lower in _RANK:
        cost = min(cost, _RANK[lower] + capitals)
    elif _WORD_LIKE.fullmatch(lower):
        # A word of a large dictionary.
        cost = min(cost, 5 + capitals)
    if len(part) >= 4 and _DATE.fullmatch(part):
        cost = min(cost, 4.5)
    if len(part) >= 3 and any(lower in row or lower in row[::-1] for row in KEYBOARD_ROWS):
        cost = min(cost, 1.5 + math.log10(len(part)) + capitals)
    return cost


def guess_cost(value: str, enough: float = math.inf) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs; 0 for an empty one.

    The search ends where every segmentation costs ``enough``; the result is then a lower bound.
    """
    best = [0.0] + [math.inf] * len(value)
    # Every further span multiplies the ways to combine spans.
    further = [0.0] + [math.inf] * len(value)
    # For each unit: how many characters equal those one unit before, and where repeats up to here may begin.
    same = [0] * (SPAN // 2 + 1)
    begins: dict[tuple[int, int], list[int]] = {}
    for end in range(1, len(value) + 1):
        cost = min(further[start] + _span_cost(value[start:end]) for start in range(max(0, end - SPAN), end))
        for unit in range(1, min(SPAN // 2, end - 1) + 1):
            same[unit] = same[unit] + 1 if value[end - 1] == value[end - 1 - unit] else 0
            if same[unit] >= unit:
                starts = begins[unit, end % unit] if same[unit] >= 2 * unit else []
                starts = [*starts, end - 2 * unit]
                costs = [further[start] + math.log10((end - start) // unit) for start in starts]
                at = costs.index(min(costs))
                cost = min(cost, costs[at] + _brute_cost(value[end - unit : end]))
                # As the repeat goes on, only earlier and cheaper beginnings gain on the best one.
                begins[unit, end % unit] = [start for start in starts[: at + 1] if further[start] <= further[starts[at]]]
        best[end], further[end] = cost, cost + 0.3
        # Every segmentation of more has a span, or a shorter repeat, that ends or begins here.
        least = min(best[max(0, end + 1 - SPAN) : end + 1])
        if least >= enough:
            return least
    return best[-1]


def find_secrets(text: str, guesses: float = GUESSES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start, then kind."""
    found = []
    for kind, pattern, group, least in FORMATS:
        pattern = HEX_RUN if kind == "hex" else pattern
        found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    known = sorted((start, end) for _, start, end in found)
    for m in CONTEXT.finditer(text):
        start, end = m.span(m.lastindex)
        # A known format may end inside the value; only what it covers whole is reported already.
        covered = start
        for a, b in known:
            if a <= covered < b:
                covered = b
        if covered < end and guess_cost(text[start:end], guesses) >= guesses:
            found.append(("guess", start, end))
    order = [kind for kind, *_ in FORMATS] + ["guess"]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans are one."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(documents: DataFrame, *, text_col: str = "text", guesses: float = GUESSES, redacted: bool = False) -> DataFrame:
    """``documents`` with ``secrets``, an array of (kind, start, end), in place of any column so named.

    Positions are code points, ends exclusive. With ``redacted`` the texts come back with their secrets
    replaced. Null texts have no secrets and stay null; repeated rows are kept.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    docs = documents.drop("secrets").withColumn("secrets", F.lit(None).cast("array<struct<kind:string,start:long,end:long>>"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            texts = block.column(text_col)
            at = block.schema.get_field_index(text_col)
            found: list[list] = [[] for _ in range(len(texts))]
            changed = {}
            for i in pc.indices_nonzero(pc.match_substring_regex(texts, ANY).fill_null(False)).to_pylist():
                text = texts[i].as_py()
                secrets = find_secrets(text, guesses)
                found[i] = [dict(zip(("kind", "start", "end"), s, strict=True)) for s in secrets]
                if redacted and secrets:
                    changed[i] = redact(text, secrets)
            if changed:
                mask = pa.array([i in changed for i in range(len(texts))])
                block = block.set_column(at, block.schema.field(at), pc.replace_with_mask(texts, mask, pa.array(changed.values(), texts.type)))
            yield block.set_column(block.num_columns - 1, "secrets", pa.array(found, spans))

    return map_texts(docs, scan, docs.schema)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each known format, and where all secrets stand."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    known = F.filter("secrets", lambda s: s["kind"] != "guess")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind, *_ in FORMATS]
    counts = [(F.size("secrets") - rest).cast("long").alias(f"n_{kind}") for rest, (kind, *_) in zip(counts, FORMATS, strict=True)]
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined("secrets").alias("spans"))
