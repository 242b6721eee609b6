"""Collocations against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wavekit.llm.collocations import collocations, frequent_phrases

COLUMNS = "doc_id long, text string, lang string, n long, phrase string, words int"


def counted(rows: list[tuple], max_words: int) -> tuple[Counter, Counter]:
    phrases, totals = Counter(), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            phrases.update((lang or "und", tuple(words[i : i + k])) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    return phrases, totals


def ranked(rows: list[tuple], max_words: int, min_count: int, top: int) -> set[tuple]:
    phrases, totals = counted(rows, max_words)
    candidates = {p: a for p, a in phrases.items() if len(p[1]) > 1 and a >= min_count}
    dropped = {
        (lang, q[i : i + k])
        for (lang, q), b in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * b >= 50 * phrases[lang, q[i : i + k]]
    }
    out = set()
    for lang in totals:
        scored = []
        for (of, p), a in candidates.items():
            if of == lang and (of, p) not in dropped:
                cuts = [(10**6 * a * a // (phrases[lang, p[:k]] * phrases[lang, p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), phrases[lang, p[:k]], phrases[lang, p[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rnd = random.Random(2)
    words = ["the", "The", "of", "en", "es", "river", "Été", "漢字", "old", "town", "a", "b", "x-1"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "? ", "\x0b"]
    texts = ["".join(rnd.choice(words) + rnd.choice(ends) for _ in range(rnd.randint(0, 80))) for _ in range(200)]
    odd = [None, "", " \t\n", "one", "the old " * 20_000, "...", texts[0], texts[0]]
    return [(t, rnd.choice(["en", "es", None])) for t in texts + odd]


@pytest.mark.parametrize(("max_words", "top"), [(2, 2000), (3, 2000), (4, 30)])
def test_collocations_equal_plain_counting(spark, texts, max_words, top):
    table = spark.createDataFrame([(i, *row, 1, "x", 2) for i, row in enumerate(texts)], COLUMNS).repartition(5)
    found = {tuple(r)[:8] for r in collocations(table, "text", "lang", max_words, 10, top).collect()}
    assert found == ranked(texts, max_words, 10, top)


def test_all_frequent_phrases_are_counted(spark, texts):
    table = spark.createDataFrame([(i, *row, 1, "x", 2) for i, row in enumerate(texts)], COLUMNS)
    phrases, totals = counted(texts, 3)
    found = {(r.lang, r.phrase): r.n for r in frequent_phrases(table, "text", "lang").collect()}
    assert found == {(lang, " ".join(p)): n for (lang, p), n in phrases.items() if n >= 10} | {(lang, ""): n for lang, n in totals.items()}


def test_no_texts_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], COLUMNS), "text", "lang").count() == 0
