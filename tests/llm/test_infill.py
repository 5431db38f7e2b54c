"""Fill-in-the-middle examples against a plain version.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from lakeprofile.llm.infill import Cuts, SummaryCache, chunk_ends, fill_in_middle, restore
from lakeprofile.llm.wordhash import text_bytes

LINES = re.compile(r"[^\n]*\n|[^\n]+")


def plain(key, text, percent, suffix_first):
    """Line count, form, prefix, middle and the rearranged text, line by line."""
    text = text or ""
    units = LINES.findall(text)
    n, digest = len(units), hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts() -> list[str | None]:
    draw = random.Random(3)
    line = lambda: "".join(draw.choices("ab é€😀<", k=draw.randint(0, 40)))
    shared = "\n".join(line() for _ in range(600))
    made = ["\n".join(line() for _ in range(draw.randint(0, 30))) for _ in range(60)]
    made += [f"{line()}\n{shared}\n{line()}" for _ in range(20)]
    return made + [None, "", "\n", "\n\n\n", "no line feed", "ends\n", "a <P> inside", "x<S>", "<M>", "\r\n\r\n", "long " * 200_000, shared, shared]


@pytest.mark.parametrize("percent,suffix_first", [(100, 50), (60, 0)])
def test_examples_match_a_line_by_line_version(spark, percent, suffix_first):
    """Also with columns that have the names of the new ones, repeated rows and a null id."""
    rows = [(i // 2 * 2 if i < 20 else i, t, "kept", "lost") for i, t in enumerate(texts())] + [(None, "one\ntwo\nthree", "kept", "lost")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunks string, form string").repartition(3)
    made = fill_in_middle(docs, 7, percent, suffix_first)
    got = made.withColumn("restored", restore(made.text, made.form)).collect()
    found = sorted(((r.doc_id, r.restored, r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.text, r.chunks) for r in got), key=repr)
    assert found == sorted(((key, text or "", *plain(key, text, percent, suffix_first), "kept") for key, text, *_ in rows), key=repr)


def test_an_empty_table_gives_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_chunks_of_a_shared_passage_are_summarised_once():
    import pyarrow as pa

    draw = random.Random(4)
    shared = "".join(draw.choices("abcdefgh \n", k=100_000))
    data, bounds = text_bytes(pa.array([shared, "some other beginning\n" + shared]))
    ends, cache = chunk_ends(data, bounds), SummaryCache()
    sizes = []
    for a, b in zip(bounds, bounds[1:]):
        edges = [int(a), *ends[(ends > a) & (ends <= b)].tolist()]
        assert Cuts([data[x:y].tobytes() for x, y in zip(edges, edges[1:])], cache).count == data[a:b].tobytes().count(b"\n") + (data[b - 1] != 10)
        sizes.append(len(cache.known))
    assert sizes[0] > 20 and sizes[1] <= sizes[0] + 2
    assert np.diff(ends).max() < 40_000


def test_a_full_cache_starts_anew():
    cache = SummaryCache(limit=10)
    assert [cache[c].lines for c in (b"a\n" * 6, b"b\n\n", b"a\n" * 6)] == [6, 2, 6]
    assert len(cache.known) == 2
