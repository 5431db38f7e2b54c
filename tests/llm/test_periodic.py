"""Runs of repeated words against a version that tries every period.  All texts are made up for the tests."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from lakeprofile.llm.periodic import find_runs, periodic_runs
from lakeprofile.llm.wordhash import word_hashes


def plain_runs(words: list[str], exponent: int, least: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // exponent + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(least, exponent * q):
                if not any(words[start : end + q - d] == words[start + d : end + q] for d in range(1, q)):
                    found.append((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


BLOCK = st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=6), st.integers(1, 7)).map(lambda x: x[0] * x[1])
TEXT = st.lists(BLOCK, max_size=6).map(lambda blocks: [w for block in blocks for w in block])


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=4), st.sampled_from([(4, 6), (2, 4), (3, 1), (2, 2)]))
def test_runs_match_every_period_tried(texts, limits):
    words, bounds = word_hashes(pa.array([" ".join(t) for t in texts]))
    want = [(start + int(bounds[i]), length, q) for i, t in enumerate(texts) for start, length, q in plain_runs(t, *limits)]
    assert [tuple(r) for r in find_runs(words, bounds, *limits).tolist()] == want


def test_texts_lose_what_repeats_after_the_first_period(spark):
    """Also nulls, white space alone, repeated rows, a null id, a very long text and a column named like a new one."""
    texts = ["x " + "a b " * 5 + " y", "a " * 5, "a " * 6, None, "", " \t\n", "one", "one", "so é so é so é so é", "w " * 200_000, "p q r " * 3, "a a a a a a b b b b b b"]
    rows = [(i if i else None, t, "own") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()}
    assert len(got) == len(texts)
    for key, text, _ in rows:
        words = (text or "").split()
        found = plain_runs(words, 4, 6) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {i for start, length, q in found for i in range(start + q, start + length)}
        assert [tuple(r) for r in got[key].runs] == found
        assert (got[key].n_words, got[key].text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_empty_tables_and_single_periods(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(docs).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, exponent=1)
