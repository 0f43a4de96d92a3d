import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import periodic_runs as module
from logloom.llm.periodic_runs import Grammar, periodic_runs


def runs_by_comparing_all(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(least, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def random_texts(draw, count):
    """Texts of few different words, half of them with a tail that repeats."""
    for _ in range(count):
        words = draw.integers(0, draw.integers(1, 5), draw.integers(0, 80)).tolist()
        if words and draw.random() < 0.5:
            words += words[-draw.integers(1, len(words) + 1):] * draw.integers(1, 6)
        yield " ".join(f"w{word}" for word in words)


@pytest.mark.parametrize("matches_at_a_time", [500_000, 10])
def test_runs_equal_comparing_all_words(monkeypatch, matches_at_a_time):
    monkeypatch.setattr(module, "MATCHES_AT_A_TIME", matches_at_a_time)
    texts = list(random_texts(np.random.default_rng(0), 200))
    for group in (texts[:100], texts[100:101], texts[101:]):
        runs, sizes, collapsed = module._search_texts([t.encode() for t in group], 12)
        for text, size, found, rest in zip(group, sizes, runs, collapsed):
            words = text.split()
            expected = runs_by_comparing_all(words)
            assert size == len(words) and [(s, p, n) for s, n, p in found.tolist()] == expected
            repeated = {i for s, p, n in expected for i in range(s + p, s + n)}
            assert rest.decode() == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_grammar_tells_how_far_places_agree():
    draw = np.random.default_rng(1)
    text = np.concatenate([[90], np.tile(draw.integers(0, 2, 40), 8), draw.integers(0, 2, 200), [91]])
    left, right = np.triu_indices(len(text), 1)
    pick = draw.integers(0, len(left), 2000)
    left, right = left[pick], right[pick]
    for step in (1, -1):
        for a, b, common in zip(left, right, Grammar(text).common(left, right, step)):
            assert all(text[a + step * i] == text[b + step * i] for i in range(common))
            assert text[a + step * common] != text[b + step * common]


def test_odd_documents(odd_documents):
    found = {r.doc_id: r.found for r in odd_documents.select(
        "doc_id", periodic_runs(3)(F.col("text")).alias("found")).collect()}
    assert [found[i].n_words for i in range(8)] == [0, 0, 0, 1, 3, 4, 1, 2]
    assert found[0].runs == [] and found[0].collapsed == "" == found[2].collapsed
    assert found[4].runs == [(0, 3, 1)] and found[4].collapsed == "word"
    assert found[5].collapsed == "é ü 漢字 \x00 <|endoftext|>" and found[7].collapsed == "tail spaces"
    assert odd_documents.where(F.lit(False)).select(periodic_runs()(F.col("text"))).count() == 0
