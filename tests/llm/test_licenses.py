"""Phrases and notices against plain searches. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from layercake.llm.licenses import NOTICES, PHRASES, _words, build_automaton, find_licenses, matched_lengths, scan_licenses
from layercake.llm.words import PLAIN, hashed_words
import pyarrow as pa

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_matched_lengths_against_all_stretches():
    rnd = random.Random(3)
    for letters in (2, 3, 6):
        templates = ["".join(rnd.choice("abcdef"[:letters]) + " " for _ in range(rnd.randrange(1, 30))) for _ in range(6)]
        automaton = build_automaton({t: "x" for t in templates[:3]}, [("y", t) for t in templates[3:]])
        held = {tuple(t.split()[i:j]) for t in templates for i in range(30) for j in range(i + 1, 31)}
        for many in (3, 60):
            texts = [" ".join(rnd.choice("abcdefz"[: letters + 1]) for _ in range(rnd.randrange(50))) for _ in range(many)]
            words, rows = hashed_words(pa.array(texts), PLAIN)
            _, lengths = matched_lengths(automaton, words, rows)
            want = []
            for t in texts:
                w = t.split()
                want += [max((n for n in range(1, i + 1) if tuple(w[i - n : i]) in held), default=0) for i in range(1, len(w) + 1)]
            assert lengths.tolist() == want


def test_phrases_against_a_plain_search():
    rnd = random.Random(8)
    parts = ["gnu", "General", "public", "license", "LICENSE", "apache", "cc", "by", "mit", "the", "of", "München", "4.0", "gnu general public license"]
    texts = [rnd.choice([" ", "-", "\n"]).join(rnd.choice(parts) for _ in range(rnd.randrange(60))) for _ in range(300)]
    automaton = build_automaton(PHRASES, NOTICES)
    phrases, _ = find_licenses(automaton, *hashed_words(pa.array(texts), PLAIN))
    for text, found in zip(texts, phrases, strict=True):
        words = WORD.findall(lower(text))
        want = [(i, label) for i in range(len(words)) for p, label in PHRASES.items() if words[i : i + len(p.split())] == p.split()]
        assert sorted((p["start"], p["label"]) for p in found) == sorted(want)


@pytest.mark.parametrize(("label", "text"), NOTICES, ids=[f"{i}-{label}" for i, (label, _) in enumerate(NOTICES)])
def test_each_notice_is_itself(label, text):
    automaton = build_automaton(PHRASES, NOTICES)
    size = len(WORD.findall(lower(text)))
    _, notices = find_licenses(automaton, *hashed_words(pa.array([f"so it says: {text} and so on"]), PLAIN))
    assert [(n["label"], n["start"], n["end"], n["covered"]) for n in notices[0]] == [(label, 3, 3 + size, 1.0)]


def test_a_notice_with_changed_words_counts_and_a_piece_does_not():
    text = dict(NOTICES)["mit"]
    words = text.split()
    changed = " ".join("PROGRAM" if w.strip('",()') == "Software" and i % 2 else w for i, w in enumerate(words))
    halves = " ".join(words[:30]) + " nothing" * 200 + " " + " ".join(words[30:])
    automaton = build_automaton(PHRASES, NOTICES)
    texts = [f"{changed} {text}", " ".join(words[:25]), halves, " ".join(words[40:] + words[:40])]
    _, notices = find_licenses(automaton, *hashed_words(pa.array(texts), PLAIN))
    assert [[n["label"] for n in found] for found in notices] == [["mit", "mit"], [], [], []]
    assert notices[0][0]["covered"] < 1 == notices[0][1]["covered"]


def test_documents(spark):
    texts = [None, "", "!!", "Released under the MIT License.", "the MIT license, not the mit License"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, license_words string")
    result = scan_licenses(docs)
    assert result.columns == ["doc_id", "text", "license_words", "license_phrases", "license_notices"]
    got = [(r.doc_id, r.license_words, [(p.label, p.start) for p in r.license_phrases], r.license_notices) for r in result.orderBy("doc_id").collect()]
    assert got[:3] == [(0, 0, [], []), (1, 0, [], []), (2, 0, [], [])]
    assert got[3:] == [(3, 5, [("mit", 3)], []), (4, 7, [("mit", 1), ("mit", 5)], []), (5, 5, [("mit", 3)], [])]
    assert scan_licenses(docs.limit(0)).count() == 0
    assert [r.license_phrases for r in scan_licenses(docs, phrases={}, notices=()).collect()] == [[]] * 6


def test_words_of_templates():
    assert [len(w) for w in _words(["a b", "", "C-d e"])] == [2, 0, 3]
    assert np.array_equal(_words(["CC by"])[0], _words(["cc BY"])[0])
