"""The operators against brute-force versions, on small rows with odd cases.

All texts, vectors and web pages here are made up for the tests.
"""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeprofile.llm import jaccard
from lakeprofile.llm import repeats as repeats_module
from lakeprofile.llm.components import components
from lakeprofile.llm.encode import WordEncoder
from lakeprofile.llm.idfiles import IdFile, read_ids, write_ids
from lakeprofile.llm.jaccard import near_copies
from lakeprofile.llm.licenses import scan_licenses, signature_rules
from lakeprofile.llm.mixing import mix_sources, poisson_thresholds
from lakeprofile.llm.neighbours import nearest_neighbours
from lakeprofile.llm.packing import best_fit_decreasing, pack_documents
from lakeprofile.llm.quality import describe, keep_quality, rising, score_quality, train
from lakeprofile.llm.repeats import remove_repeats
from lakeprofile.llm.shared import groups_for
from lakeprofile.llm.topk import bounded_blocks, exact_top_k
from lakeprofile.llm.warc import convert_arc, read_warc, warc_date, warc_records

DOCS = "doc_id long, text string, source string, id string, n_words string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, long, short, empty and null texts."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 4)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 120))) for _ in range(40)]
    shared = " ".join(word() for _ in range(30))
    texts += [f"{t}\n{shared}" for t in texts[:10]] + texts[:6] + [texts[0].upper()]
    base = [word() for _ in range(200)]
    for i in range(70):  # more copies than a token may have to be rare
        copy = list(base)
        copy[i] = word() + "x"
        texts.append(" ".join(copy))
    return texts + [None, "", " \t\n", "one", "one", "two words", " lead  and trail \n", "same " * 90, "long " + "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids out of order, a null source, and columns whose names operators use themselves."""
    texts = made_up_texts()
    rows = [((i * 37) % 1009, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_repeats_match_brute_force(docs):
    got, seen = by_id(remove_repeats(docs, 8)), set()
    for doc in sorted(docs.collect()):
        words = (doc.text or "").encode().split()
        gone = set()
        for i in range(len(words) - 7):
            window = tuple(words[i : i + 8])
            if window in seen:
                gone.update(range(i, i + 8))
            seen.add(window)
        row = got[doc.doc_id]
        assert (row.n_words, row.n_removed, row.id) == (len(words), len(gone), "x")
        assert (row.text or "").encode().split() == [w for i, w in enumerate(words) if i not in gone]


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (2, 75)])
def test_near_copies_match_brute_force(docs, words, percent):
    sets, group = {}, {}
    for doc in docs.collect():
        w = "".join(c.lower() if c.isascii() else c for c in doc.text or "").split()
        sets[doc.doc_id] = {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, min(len(w), 1)))}
        group[doc.doc_id] = doc.doc_id
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, words, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_components_of_long_chains(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(100, 99), (100, 100)], "a long, b long"))
    assert dict(components(edges).collect()) == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, ours = Tokenizer.from_file(path), WordEncoder(path, max_words=300)
    odd = ["nul \0 in a text", "\0", "it's, we'll. x²,y é, é́,", "a\tb \tc\t d\t\ne", "x\n\n y", "\n a", "a \n", "a b   c", "<|endoftext|> b", "a <|endoftext|> b", "x<|startoftext|>y", "日本 語。"]
    odd += ["J\u030c j\u030c", "İ ΣΑΣ ß", "a\u00a0 b \u2003c", "“a” b", "It'S a.'s b,'d (X) y_z", "x=\u0338y <\u0338 z", "A1.2b\nC\n"]
    for text in [*filter(None, made_up_texts()), *odd]:
        assert np.frombuffer(ours.encode(text), dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_encoder_learns_a_word_once_whatever_its_case_and_punctuation():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder.encode(" word Word, word. WORD\nword; word")
    assert set(encoder.known) == {"", " word", ",", ".", ";"}


def test_packing_is_gapless_and_whole(docs):
    rows = pack_documents(docs, TOKENIZER, capacity=64, group_rows=60).toPandas()
    assert set(rows.doc_id) == {d.doc_id for d in docs.collect()}
    for _, piece in rows.sort_values("piece").groupby("doc_id"):
        assert piece.start.tolist() == [0, *piece.length.cumsum()[:-1]] and (piece.length[1:] == 64).all()
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 64


def test_packing_passes_over_a_text_column_named_copy(spark):
    docs = spark.createDataFrame([(1, "some text", "own")], "doc_id long, text string, copy string")
    assert pack_documents(docs, TOKENIZER).select("doc_id", "piece", "offset").collect() == [(1, 0, 0)]


def test_copies_of_a_document_spread_over_packing_groups(spark):
    copies = spark.range(1, 401).select(F.lit(7).alias("doc_id"), F.lit("short text").alias("text"), F.col("id").alias("copy"))
    rows = pack_documents(copies, TOKENIZER, capacity=64, group_rows=100).groupBy(F.shiftright("sequence_id", 40)).count().collect()
    assert len(rows) == 4 and sum(r["count"] for r in rows) == 400 and max(r["count"] for r in rows) < 150


def test_best_fit_takes_the_tightest_sequence():
    lengths = sorted((random.Random(1).randint(1, 50) for _ in range(400)), reverse=True)
    rooms = []
    for n, (sequence, offset) in zip(lengths, best_fit_decreasing(lengths, 50)):
        fitting = [r for r in rooms if r >= n]
        if sequence == len(rooms):
            assert not fitting
            rooms.append(50)
        else:
            assert rooms[sequence] == min(fitting)
        assert offset == 50 - rooms[sequence]
        rooms[sequence] -= n


def test_id_files_round_trip(docs, tmp_path):
    files = write_ids(docs, TOKENIZER, 1, f"file://{tmp_path}/ids")
    got, before, encode = by_id(read_ids(docs, files)), 0, WordEncoder(TOKENIZER).encode
    for doc in sorted(docs.collect()):
        ids = encode(doc.text) + b"\1\0\0\0"
        assert tuple(got[doc.doc_id]) == (doc.doc_id, before, len(ids) // 4, zlib.crc32(ids))
        before += len(ids) // 4
    part = IdFile(files[0][0])
    assert part.ids(int(part.index[0, 0]))[-1] == 1
    with pytest.raises(KeyError):
        part.ids(-5)


def test_mixing_reaches_weights_and_repeats_itself(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").alias("source"), F.lit("text").alias("text"))
    first, second = [sorted(tuple(str(x) for x in r) for r in mix_sources(docs).collect()) for _ in range(2)]
    assert first == second
    share = sum(r[1] == "big" for r in first) / len(first)
    assert abs(share - 0.5) < 0.05 and abs(len(first) - 6000) < 400
    assert {r.source for r in mix_sources(docs, {"big": 2.0, "absent": 1.0}).collect()} == {"big"}
    assert mix_sources(docs, {"absent": 1.0}).count() == 0
    rates = spark.createDataFrame([("a", 900.0), (None, 1e6), ("b", 0.0)], "source string, rate double")
    sums = {r.source: r.sums for r in poisson_thresholds(rates).collect()}
    assert set(sums) == {"a", None} and abs(sums["a"][900] - 0.5089) < 1e-3 and abs(sums[None][10**6] - 0.5003) < 1e-3
    assert all(abs(s[-1] - 1) < 1e-6 for s in sums.values())


def test_extra_columns_may_have_the_names_operators_use(spark):
    own = ["_id", "_starts", "_source", "_n", "_sums", "marked_id", "Marked_Starts", "source_key", "source_sums", "copy_order"]
    docs = spark.createDataFrame([(1, "a b c d", "s"), (2, "a b c d e", "s")], "doc_id long, text string, source string").withColumns({name: F.lit("own") for name in own})
    cut = remove_repeats(docs, 4)
    assert sorted(r.text for r in cut.collect()) == ["a b c d", "e"] and cut.columns == [*docs.columns, "n_words", "n_removed"]
    mixed = mix_sources(docs, size=50.0)
    assert mixed.columns == [*docs.columns, "copy"] and {r[name] for r in mixed.collect() for name in own} == {"own"}


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with repeats, and null, zero, short, broken and infinite ones."""
    draw = np.random.default_rng(3)
    rows = (draw.normal(size=(12, 8))[draw.integers(0, 12, 400)] + 0.2 * draw.normal(size=(400, 8))).tolist()
    rows += rows[:3] * 8 + [None, [], [1.0], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8]
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").repartition(3)


def usable(vectors, zero: bool) -> dict[int, np.ndarray]:
    kept = {r.vec_id: np.array(r.embedding or [], dtype=float) for r in vectors.collect()}
    return {i: v for i, v in kept.items() if len(v) == 8 and np.isfinite(v).all() and (zero or v.any())}


def test_top_k_matches_brute_force(vectors):
    known = {i: np.floor(256 * v) for i, v in usable(vectors, True).items()}
    got = exact_top_k(vectors, F.col("vec_id") % 5 == 0, k=4, scale=256, pivots=5, chunk_rows=100, query_rows=20).collect()
    expected = [(q, n + 1, i, -s) for q in known if q % 5 == 0 for n, (s, i) in enumerate(sorted((-int(v @ known[q]), i) for i, v in known.items() if i != q)[:4])]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_top_k_sends_clustered_rows_to_few_cells(spark):
    draw = np.random.default_rng(5)
    centres = 3 * np.eye(16)[:12]
    x = centres[np.arange(1200) % 12] + 0.05 * draw.normal(size=(1200, 16))
    rows = spark.createDataFrame([(i, v, i % 7 == 0) for i, v in enumerate(x.tolist())], "id long, vector array<double>, is_query boolean")
    sent = bounded_blocks(rows, centres, 5, 500, 1000, 16, lambda v: v).where("NOT is_query").agg(F.sum(F.length("ids")) / 8).first()[0]
    assert 1200 <= sent < 1.5 * 1200  # every row goes to its own cell, and hardly one to the 11 others
    got = exact_top_k(rows, F.col("is_query"), pivots=12, id_column="id", vector_column="vector").collect()
    scores = x[::7] @ x.T
    scores[np.arange(len(scores)), 7 * np.arange(len(scores))] = -np.inf
    expected = [(7 * q, n + 1, int(i)) for q, row in enumerate(scores) for n, i in enumerate(np.argsort(-row, kind="stable")[:5])]
    assert sorted(tuple(r)[:3] for r in got) == expected


def test_top_k_counts_repeated_ids_one_by_one(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [2.0, 1.0]), (2, [0.0, 3.0]), (2, [0.0, 3.0])]
    got = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=4).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 2, 3.0), (0, 2, 2, 3.0), (0, 3, 1, 2.0), (0, 4, 1, 1.0)]


def test_top_k_finds_few_usable_vectors_among_broken_ones(spark):
    broken = [[float("nan"), 1.0], [None, 1.0], [float("inf"), 1.0], [1.0]]
    rows = [(i, broken[i % 4]) for i in range(2000)] + [(2000, [1.0, 0.0]), (2001, [2.0, 0.0]), (2002, [3.0, 0.0])]
    got = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 2000, k=2)
    assert sorted(map(tuple, got.collect())) == [(2000, 1, 2002, 3.0), (2000, 2, 2001, 2.0)]


def test_neighbours_are_exact_at_factor_one(vectors):
    known = usable(vectors, False)
    got = nearest_neighbours(vectors, F.col("vec_id") % 5 == 0, k=4, factor=1.0, shard_rows=100).collect()
    expected = [(q, n + 1, i) for q in known if q % 5 == 0 for n, (_, i) in enumerate(sorted((np.sqrt(((v - known[q]) ** 2).sum()), i) for i, v in known.items() if i != q)[:4])]
    assert sorted((r[0], r[1], r[2]) for r in got) == sorted(expected)


def test_archives_of_both_versions(spark, tmp_path):
    paths = []
    for version, extra in ((1, ""), (2, " 200 - - 0 f")):
        about = f"{version} 0 test\n\n".encode()
        data = f"filedesc://x 0.0.0.0 2001 text/plain{extra} {len(about)}\n".encode() + about + b"\n"
        for number, payload in enumerate((b"same", b"", b"own %d\n\n" % version)):
            block = b"HTTP/1.0 200 OK\r\nX-Number: %d\r\n\r\n" % (10 * version + number) + payload
            data += f"http://a.example/{number} 1.2.3.4 20010203040506 text/html{extra} {len(block)}\n".encode() + block + b"\n"
        path = tmp_path / f"{version}.arc"
        path.write_bytes(gzip.compress(data) if version == 2 else data)
        paths.append(f"file://{path}")
    made = convert_arc(spark, paths, f"file://{tmp_path}/warc", "X-Number")
    rows = {r.number: (r.payload_bytes, r.record_type, r.refers_to) for r in warc_records(spark, made, "X-Number").collect()}
    assert rows == {10: (4, "revisit", 20), 11: (0, "revisit", 21), 12: (7, "response", None), 20: (4, "response", None), 21: (0, "response", None), 22: (7, "response", None)}
    assert {f["WARC-Date"] for p in made for f, _ in read_warc(p)} == {"2001-02-03T04:05:06Z"}
    assert warc_date("2001") == "2001-01-01T00:00:00Z"


def test_license_phrases_and_outranked_names(spark):
    texts = ["All rights reserved. ALL RIGHTS RESERVED", "x the GNU Lesser General Public License, version 2.1 y", "CC BY, cc by 4.0", "cc byte", None, "", "é all rights reserved"]
    rows = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    found = {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in rows.items()}
    assert found == {0: (6, 2, 0, 3, "reserved"), 1: (11, 1, 4, 4, "gpl"), 2: (6, 2, 0, 2, "cc-by"), 3: (2, 0, None, None, ""), 4: (0, 0, None, None, ""), 5: (0, 0, None, None, ""), 6: (4, 1, 1, 1, "reserved")}
    assert rows[1].labels == "gpl,lgpl-2.1" and "cc-by-4.0" in rows[2].labels.split(",") and rows[5].score == 0


def shortest_match(pattern: str) -> str:
    """Words that a licence rule matches: first alternatives, without optional groups."""
    text = pattern.removesuffix("(?= )").replace("[cs]", "s").replace(r"\d", "0").replace(" ?", " ")
    while (simpler := re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)(\?|\*|\{0,\d+\})?", lambda m: "" if m[2] else m[1], text)) != text:
        text = simpler
    text = " ".join(text.split("|")[0].replace("s?", "s").split())
    assert re.match(pattern, f" {text} "), text
    return text


def test_every_license_rule_is_found_at_the_end_of_a_long_text(spark):
    rules = signature_rules()
    texts = ["word " * 1000 + shortest_match(pattern) for _, _, _, pattern, _ in rules]
    rows = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    missing = [(label, texts[i][5000:]) for i, (_, label, _, _, _) in enumerate(rules) if label not in rows[i].labels.split(",")]
    assert not missing


def test_license_names_after_a_longer_name_that_holds_them(spark):
    text = "GNU Lesser General Public License version 3 or the GNU General Public License version 3, MIT License, MIT License"
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "gpl,gpl-3.0,lgpl-3.0,mit"
    assert [(n.first, n.last, n.label) for n in row.notices] == [(0, 6, "lgpl-3.0"), (9, 14, "gpl-3.0"), (15, 16, "mit"), (17, 18, "mit")]


def test_sentences_do_not_hide_the_licences_they_name(spark):
    texts = ["No part of the GPL 3.0 manual may be reproduced without permission", "No part of the MIT License may be reproduced without permission"]
    rows = by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [rows[i].labels for i in (0, 1)] == ["gpl-3.0,no-reuse", "mit,no-reuse"]


def test_long_license_sentences_are_found_whole(spark):
    text = "No part of this publication or any accompanying material may be reproduced or distributed in any form or by any means electronic or mechanical without the prior written permission"
    row = scan_licenses(spark.createDataFrame([(1, f"one two {text} of us")], "doc_id long, text string")).first()
    assert [(n.first, n.last, n.label) for n in row.notices] == [(2, 30, "no-reuse")]


def test_quality_separates_held_out_rows(spark):
    draw = random.Random(2)
    text = lambda good: " ".join("".join(draw.choices("abcdefg" if good else "ABC$%", k=4)) for _ in range(60))
    docs = spark.createDataFrame([(i, text(i % 3 > 0)) for i in range(600)] + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.range(400).select("id", (F.col("id") % 3 > 0).cast("int").alias("label"))
    described = describe(docs, "doc_id", "text")
    model = train(described, labels)
    scores = dict(score_quality(described, model).collect())
    assert len(scores) == 602 and all((scores[i] > 0.5) == (i % 3 > 0) for i in range(400, 600))
    assert keep_quality(docs.where("doc_id < 600"), model).count() == 400
    assert set(dict(score_quality(described, train(described, labels.limit(0))).collect()).values()) == {0.5}
    assert rising(np.array([1.0, 0.0, 2.0]), np.array([1.0, 3.0, 1.0])).tolist() == [0.25, 0.25, 2.0]


def test_empty_tables(spark, tmp_path):
    docs, vectors = spark.createDataFrame([], DOCS), spark.createDataFrame([], "vec_id long, embedding array<float>")
    every = F.lit(True)
    results = [remove_repeats(docs), near_copies(docs), pack_documents(docs, TOKENIZER), mix_sources(docs), scan_licenses(docs)]
    results += [exact_top_k(vectors, every), nearest_neighbours(vectors, every), read_ids(docs, write_ids(docs, TOKENIZER, 1, f"file://{tmp_path}/none"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_groups_stay_level_as_the_input_grows(spark):
    texts = spark.range(1000).select(F.repeat(F.lit("x"), 100).alias("text"))
    least = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert groups_for(texts, "text", 1000) == 100 and groups_for(texts.union(texts), "text", 1000) == 200
    assert groups_for(texts, "text", 1 << 20) == groups_for(texts.limit(0), "text", 1000) == least


def test_many_small_groups_change_no_result(docs, monkeypatch):
    repeats, copies = by_id(remove_repeats(docs, 8)), by_id(near_copies(docs))
    for module in (jaccard, repeats_module):
        monkeypatch.setattr(module, "GROUP_BYTES", 64)
    assert by_id(remove_repeats(docs, 8)) == repeats and by_id(near_copies(docs)) == copies
