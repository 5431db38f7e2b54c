"""The word-pair model against a version with dictionaries.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from lakeprofile.llm.perplexity import USUAL_DISCOUNTS, learn_pairs, score_texts
from lakeprofile.work import run_folder


def words_of(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*lowered.encode().split(), "end"]


class PlainModel:
    """Interpolated modified Kneser-Ney over pairs, straight from its definition."""

    def __init__(self, texts: list[str | None]):
        sequences = [["start", *words_of(t)] for t in texts]
        self.words = Counter(w for s in sequences for w in s[1:])
        self.pairs = Counter(p for s in sequences for p in zip(s, s[1:]))
        self.before, self.after = Counter(b for _, b in self.pairs), defaultdict(list)
        for (a, _), n in self.pairs.items():
            self.after[a].append(n)
        self.of_pairs, self.of_words = self.discounts(self.pairs), self.discounts(self.before)

    @staticmethod
    def discounts(counts: Counter) -> list[float]:
        n = [sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]
        if not all(n):
            return list(USUAL_DISCOUNTS)
        y = n[0] / (n[0] + 2 * n[1])
        return [0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]

    def lower(self, word) -> float:
        total = sum(self.before.values())
        freed = sum(self.of_words[min(c, 3)] for c in self.before.values()) / total if total else 1
        count = self.before[word]
        return (count - self.of_words[min(count, 3)]) / max(total, 1) + freed / (len(self.words) + 1)

    def chance(self, before, word) -> float:
        counts = self.after.get(before)
        if not counts:
            return self.lower(word)
        count = self.pairs[before, word]
        freed = sum(self.of_pairs[min(c, 3)] for c in counts)
        return (count - self.of_pairs[min(count, 3)] + freed * self.lower(word)) / sum(counts)

    def score(self, text) -> tuple:
        tokens, total = words_of(text), sum(self.words.values()) + 0.1 * (len(self.words) + 1)
        base = sum(math.log10((self.words[w] + 0.1) / total) for w in tokens)
        return len(tokens), sum(w in self.words for w in tokens), base, sum(math.log10(self.chance(*p)) for p in zip(["start", *tokens], tokens))


def texts() -> list[str | None]:
    draw = random.Random(8)
    word = lambda: "w" + str(int(draw.paretovariate(0.7)))
    made = [" ".join(word() for _ in range(draw.randint(0, 200))) for _ in range(120)]
    return made + [None, "", " \n", made[0], made[0], "Upper É upper é", "the cat " * 20_000]


@pytest.mark.parametrize("group_tokens", [4_000_000, 3_000])
def test_scores_match_the_definition(spark, group_tokens):
    """With one group of pairs and with many; ids repeat and one is null."""
    rows = [(None if i == 3 else i // 2, t, "own") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "id long, body string, score string").repartition(4)
    seen = [t for i, t, _ in rows if i is None or i % 5]
    model = learn_pairs(docs.where("id IS NULL OR id % 5 <> 0"), run_folder(spark, "pairs"), group_tokens, "body")
    plain = PlainModel(seen)
    assert (model.vocabulary.tokens, model.vocabulary.size) == (sum(plain.words.values()), len(plain.words))
    got = sorted((r.id or -1, r.n_tokens, r.n_known, round(r.base_score, 4), round(r.score / r.n_tokens, 5)) for r in score_texts(docs, model, "id", "body").collect())
    want = sorted((i or -1, n, known, round(base, 4), round(score / n, 5)) for i, t, _ in rows for n, known, base, score in [plain.score(t)])
    assert len(got) == len(want)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(a[3:] == pytest.approx(b[3:], abs=2e-4) for a, b in zip(got, want))


def test_chances_add_up_to_one(spark):
    plain = PlainModel(texts())
    for before in ("start", b"w1", b"unseen", b"w2"):
        assert sum(plain.chance(before, w) for w in [*plain.words, "unknown"]) == pytest.approx(1)


def test_a_model_of_nothing_knows_no_word(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = learn_pairs(docs.where("doc_id > 5"), run_folder(spark, "pairs"))
    assert sorted(tuple(r) for r in score_texts(docs, model).collect()) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert score_texts(docs.where("doc_id > 5"), model).count() == 0
