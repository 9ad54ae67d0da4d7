"""Licences named or quoted in texts, found with a suffix automaton of their wording.

One automaton holds every stretch of words of all templates. Reading a text word by word, it tells
at each word how long a stretch ending there stands in some template. Whole phrases that name a
licence show at once. Long stretches of a notice are chained in template order, so a notice counts
although names, years or a few words differ; how much of the template the chain covers decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.words import PLAIN, hashed_words, map_texts, text_blocks

#: Phrases that name a licence, and the label that each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: (label, wording) of common licences and notices.
NOTICES = (
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc-sa", "CC BY-NC-SA 4.0"),
    ("cc-by-nd", "CC BY-ND 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-sa", "CC BY-SA 4.0"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.",
    ),
    (
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
        "License, or (at your option) any later version.",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
)

#: Shorter stretches of a notice are chance.
LEAST_WORDS = 4
#: The share of a notice's words that its chained stretches cover at least.
LEAST_COVERED = 0.7
#: Between chained stretches stand at most so many words that the notice lacks.
LARGEST_GAP = 20
#: Fewer stretches than this are read one after another, more side by side.
SIDE_BY_SIDE = 16

PLACES = "array<struct<label:string,start:long,end:long,covered:double>>"
_PLACES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())]))


@dataclass(frozen=True)
class Automaton:
    """Where reading one more word leads, for every state and known word, and what each state stands for."""

    #: Sorted hashes of the templates' words; columns of the two tables below, after one for unknown words.
    vocabulary: np.ndarray
    follow: np.ndarray
    #: The length matched after the step if the state had to be shortened, else 0.
    cut: np.ndarray
    #: For each state, the phrases that its stretches end with: (phrase, number of words).
    phrases: list[tuple[tuple[int, int], ...]]
    #: For each state, where its stretches end: (notice, number of words up to there).
    ends: list[tuple[tuple[int, int], ...]]
    phrase_labels: list[str]
    notice_labels: list[str]
    notice_sizes: list[int]


def _words(texts: list[str]) -> list[np.ndarray]:
    words, rows = hashed_words(pa.array(texts, pa.string()), PLAIN)
    return np.split(words, rows[1:-1])


def build_automaton(phrases: Mapping[str, str], notices: Sequence[tuple[str, str]]) -> Automaton:
    """The suffix automaton of all phrases and notices, with its steps laid out as tables."""
    templates = _words([*phrases, *(text for _, text in notices)])
    vocabulary = np.unique(np.concatenate([*templates, np.zeros(0, np.uint64)]))
    length, link, steps = [0], [-1], [{}]
    ends: list[set[tuple[int, int]]] = [set()]

    def state(size: int, suffix: int, onward: dict[int, int]) -> int:
        length.append(size)
        link.append(suffix)
        steps.append(onward)
        ends.append(set())
        return len(length) - 1

    def split(source: int, word: int) -> int:
        """The state that stands for ``source`` plus the word and for nothing longer."""
        target = steps[source][word]
        if length[target] == length[source] + 1:
            return target
        shorter = state(length[source] + 1, link[target], dict(steps[target]))
        link[target] = shorter
        while source >= 0 and steps[source].get(word) == target:
            steps[source][word] = shorter
            source = link[source]
        return shorter

    for number, template in enumerate(templates):
        last = 0
        for place, word in enumerate(np.searchsorted(vocabulary, template).tolist(), 1):
            if word in steps[last]:
                last = split(last, word)
            else:
                new, source = state(length[last] + 1, 0, {}), last
                while source >= 0 and word not in steps[source]:
                    steps[source][word] = new
                    source = link[source]
                if source >= 0:
                    link[new] = split(source, word)
                last = new
            ends[last].add((number, place))

    # What ends with a stretch also ends with the stretch's own endings.
    by_length = sorted(range(len(length)), key=length.__getitem__)
    for s in reversed(by_length[1:]):
        ends[link[s]] |= ends[s]
    own = [()] * len(length)
    for number, template in enumerate(templates[: len(phrases)]):
        s = 0
        for word in np.searchsorted(vocabulary, template).tolist():
            s = steps[s][word]
        if s:
            own[s] = (*own[s], (number, len(template)))
    follow = np.zeros((len(length), len(vocabulary) + 1), np.int32)
    cut = np.zeros_like(follow)
    for s in by_length:
        if s:
            own[s] = own[s] + own[link[s]]
            follow[s] = follow[link[s]]
            # Shortened to the suffix, which is as long as its own state allows.
            cut[s] = np.where(cut[link[s]] > 0, cut[link[s]], np.where(follow[s] > 0, length[link[s]] + 1, 0))
        for word, target in steps[s].items():
            follow[s, word + 1], cut[s, word + 1] = target, 0
    in_notices = [tuple(sorted((n - len(phrases), p) for n, p in e if n >= len(phrases))) for e in ends]
    return Automaton(vocabulary, follow, cut, own, in_notices, list(phrases.values()), [label for label, _ in notices], [len(t) for t in templates[len(phrases) :]])


def matched_lengths(automaton: Automaton, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(state, length) for each word: the longest stretch ending there that stands in a template.

    Stretches of known words are read side by side, longest first; the last few one by one.
    """
    columns = np.zeros(len(words), np.int64)
    if len(automaton.vocabulary):
        at = np.minimum(np.searchsorted(automaton.vocabulary, words), len(automaton.vocabulary) - 1)
        columns = np.where(automaton.vocabulary[at] == words, at + 1, 0)
    known = np.concatenate([[False], columns > 0])
    heads = np.isin(np.arange(len(words)), rows)
    starts = np.flatnonzero(known[1:] & (heads | ~known[:-1]))
    stops = np.append(np.flatnonzero(~known[1:]), len(words))
    ends = np.minimum(stops[np.searchsorted(stops, starts)], np.append(starts[1:], len(words)))
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - starts)[order]

    states, lengths = np.zeros(len(words), np.int32), np.zeros(len(words), np.int32)
    state, length = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
    step = 0
    while True:
        active = int(np.searchsorted(-sizes, -step))
        if active < SIDE_BY_SIDE:
            break
        at = starts[:active] + step
        before, word = state[:active], columns[at]
        cut = automaton.cut[before, word]
        length = np.where(cut > 0, cut, length[:active] + 1)
        state = automaton.follow[before, word]
        states[at], lengths[at] = state, length
        step += 1
    for i in range(active):
        s, n = int(state[i]), int(length[i])
        for at in range(int(starts[i]) + step, int(starts[i] + sizes[i])):
            cut = int(automaton.cut[s, columns[at]])
            s, n = int(automaton.follow[s, columns[at]]), cut or n + 1
            states[at], lengths[at] = s, n
    return states, lengths


def chained(stretches: list[tuple[int, int, int]], size: int, least: float, gap: int) -> list[tuple[int, int, float]]:
    """(start, end, covered share) of every chain that covers ``least`` of a notice of ``size`` words or more.

    ``stretches`` are (end in the text, end in the notice, words), by end. A chain goes forward in both;
    words that overlap count once. Of chains that share text, the one that covers most stays.
    """
    best: list[tuple[int, int, int, int]] = []
    recent = 0
    for end, place, words in stretches:
        covered, start = words, end - words
        while recent < len(best) and best[recent][0] < end - size - gap:
            recent += 1
        for other, there, total, begin in best[recent:]:
            new = min(words, end - other, place - there)
            if new > 0 and end - words - other <= gap and total + new > covered:
                covered, start = total + new, begin
        best.append((end, place, covered, start))
    found: list[tuple[int, int, float]] = []
    for end, _, covered, start in sorted(best, key=lambda b: (-b[2], b[0])):
        if covered < least * size:
            break
        if all(end <= a or b <= start for a, b, _ in found):
            found.append((start, end, covered / size))
    return sorted(found)


@lru_cache(maxsize=4)
def _automaton(phrases: tuple, notices: tuple) -> Automaton:
    return build_automaton(dict(phrases), notices)


def find_licenses(automaton: Automaton, words: np.ndarray, rows: np.ndarray, least_covered: float = LEAST_COVERED) -> tuple[list[list[dict]], list[list[dict]]]:
    """For each text, (phrases, notices) as label, start, end and covered share, in words."""
    states, lengths = matched_lengths(automaton, words, rows)
    phrases: list[list[dict]] = [[] for _ in rows[1:]]
    notices: list[list[dict]] = [[] for _ in rows[1:]]
    named = np.array([bool(p) for p in automaton.phrases])
    for at in np.flatnonzero(named[states]).tolist():
        text = int(np.searchsorted(rows, at, "right")) - 1
        for phrase, size in automaton.phrases[states[at]]:
            if size <= lengths[at]:
                end = at + 1 - int(rows[text])
                phrases[text].append({"label": automaton.phrase_labels[phrase], "start": end - size, "end": end, "covered": 1.0})
    # A stretch is whole where the next word doesn't prolong it.
    after = np.append(lengths[1:], 0)
    after[rows[1:-1][rows[1:-1] > 0] - 1] = 0
    stretches: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for at in np.flatnonzero((lengths >= LEAST_WORDS) & (after != lengths + 1)).tolist():
        text = int(np.searchsorted(rows, at, "right")) - 1
        for notice, place in automaton.ends[states[at]]:
            stretches.setdefault((text, notice), []).append((at + 1 - int(rows[text]), place, int(lengths[at])))
    chains = []
    for (text, notice), parts in stretches.items():
        size = automaton.notice_sizes[notice]
        chains += [(text, -covered, -size, notice, start, end) for start, end, covered in chained(parts, size, least_covered, LARGEST_GAP)]
    # Notices of related licences share most of their words; the one covered best is meant.
    for text, covered, _, notice, start, end in sorted(chains):
        if all(end <= n["start"] or n["end"] <= start for n in notices[text]):
            notices[text].append({"label": automaton.notice_labels[notice], "start": start, "end": end, "covered": -covered})
    return phrases, [sorted(n, key=lambda place: place["start"]) for n in notices]


def scan_licenses(
    documents: DataFrame,
    *,
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES,
    least_covered: float = LEAST_COVERED,
) -> DataFrame:
    """``documents`` with ``license_words``, ``license_phrases`` and ``license_notices`` in place of any columns so named.

    Words are of digits, letters and everything beyond ASCII; A-Z counts as a-z. ``license_words`` is their
    number. The other two hold (label, start, end, covered share of the template), counted in words, ends
    exclusive: every place of a phrase, and every chain of stretches that covers ``least_covered`` of a notice,
    unless another notice fits that place better.
    Null and empty texts have none. Repeated rows are kept.
    """
    added = {"license_words": "long", "license_phrases": PLACES, "license_notices": PLACES}
    docs = documents.drop(*added).withColumns({c: F.lit(None).cast(t) for c, t in added.items()})
    templates = tuple(phrases.items()), tuple(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(*templates)
        for block in text_blocks(batches, text_col):
            words, rows = hashed_words(block.column(text_col), PLAIN)
            found = find_licenses(automaton, words, rows, least_covered)
            values = [pa.array(np.diff(rows), pa.int64()), *(pa.array(f, _PLACES) for f in found)]
            for i, (name, value) in enumerate(zip(added, values, strict=True)):
                block = block.set_column(block.num_columns - 3 + i, name, value)
            yield block

    return map_texts(docs, scan, docs.schema)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many phrases name a licence, where the first and last begin, and the labels of all licences."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    both = F.concat("license_phrases", "license_notices")

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.select(
        "doc_id",
        F.col("license_words").alias("n_words"),
        F.size("license_phrases").cast("long").alias("n_base"),
        F.array_min(F.col("license_phrases")["start"]).alias("first_word"),
        F.array_max(F.col("license_phrases")["start"]).alias("last_word"),
        labels(F.col("license_phrases")).alias("base_labels"),
        labels(both).alias("labels"),
        F.coalesce(F.array_max(both["covered"]), F.lit(0.0)).alias("score"),
    )
