"""Turn texts into fill-in-the-middle examples.

A text is cut at two random line ends into prefix, middle and suffix, which are
put in an order where the middle comes last.  Finding the cuts takes the number
of lines and code points before them.  A rolling hash cuts texts into chunks at
places that depend on nearby bytes alone, so a passage that many texts share
gives the same chunks wherever it stands.  Each distinct chunk is summarised
once; a cache looks summaries up by the chunk's whole content, and sums of
summaries lead to the chunk that holds a cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.wordhash import small_batches, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes that the rolling hash looks back on.
LOOK_BACK = 32
#: Random 32-bit value of each byte, fixed by the seed.
GEAR = np.random.Generator(np.random.PCG64(11)).integers(0, 2**32, 256, dtype=np.uint32)


class Summary(NamedTuple):
    """What a chunk adds to the counts of its text, and whether a line goes on at its end."""

    lines: int
    characters: int
    open: bool


def summarise(chunk: bytes) -> Summary:
    # Every byte of UTF-8 but 0b10xxxxxx begins a character, so counts of parts add up wherever they are cut.
    values = np.frombuffer(chunk, dtype=np.uint8)
    return Summary(chunk.count(b"\n"), int(np.count_nonzero((values & 0xC0) != 0x80)), not chunk.endswith(b"\n"))


class SummaryCache:
    """Summaries by chunk content, holding at most ``limit`` bytes of chunks."""

    def __init__(self, limit: int = 32 << 20):
        self.limit, self.size, self.known = limit, 0, {}

    def __getitem__(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            if self.size > self.limit:
                self.known.clear()
                self.size = 0
            found = self.known[chunk] = summarise(chunk)
            self.size += len(chunk)
        return found


def chunk_ends(data: np.ndarray, bounds: np.ndarray, average: int = 2048) -> np.ndarray:
    """Ends of all chunks of a text column; each row ends one, and so do hashes below a limit."""
    rolled = GEAR[data]
    step = 1
    while step < LOOK_BACK:  # twice as many bytes in every round
        rolled[step:] += rolled[:-step] << np.uint32(step)
        step *= 2
    ends = np.flatnonzero(rolled < 2**32 // average) + 1
    # A hash that reaches into the row before says nothing about this one.
    ends = ends[ends - bounds[np.searchsorted(bounds, ends, side="left") - 1] >= LOOK_BACK]
    return np.union1d(ends, bounds[1:])


class Cuts:
    """Finds line ends in one text by the summaries of its chunks."""

    def __init__(self, chunks: list[bytes], cache: SummaryCache):
        found = [cache[chunk] for chunk in chunks]
        self.chunks = chunks
        self.lines = np.cumsum([0, *(s.lines for s in found)])
        self.characters = np.cumsum([0, *(s.characters for s in found)])
        self.bytes = np.cumsum([0, *map(len, chunks)])
        #: Lines with their line feeds; the last may lack one.
        self.count = int(self.lines[-1]) + bool(found and found[-1].open)

    def after(self, line: int) -> tuple[int, int]:
        """Bytes and characters of the first ``line`` lines."""
        if line == 0 or line == self.count:
            last = -1 if line else 0
            return int(self.bytes[last]), int(self.characters[last])
        at = int(np.searchsorted(self.lines, line)) - 1
        chunk = self.chunks[at]
        feeds = np.flatnonzero(np.frombuffer(chunk, dtype=np.uint8) == 10)
        end = int(feeds[line - self.lines[at] - 1]) + 1
        return int(self.bytes[at]) + end, int(self.characters[at]) + summarise(chunk[:end]).characters


def draws(seed: int, key: object) -> list[int]:
    """Four 32-bit numbers from the SHA-256 of the seed and a row's id."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents with their text rearranged: every row and column, and four columns more.

    Of each hundred texts about ``percent`` are rearranged, ``suffix_first`` in
    a hundred of these as suffix, prefix, middle (``form`` spm) and the others
    as prefix, suffix, middle (psm).  An empty text, or one that holds a marker
    already, keeps its text (plain).  ``n_lines`` counts the lines;
    ``prefix_chars`` and ``middle_chars`` are the code points of the two parts,
    null for plain texts.  A null text counts as empty and comes back so.  Rows
    that share an id draw the same numbers, rows without an id those of an
    empty one.  Columns with the names of the new ones are replaced.
    """
    added = {"n_lines": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long"}
    kept = documents.drop(*added)
    schema = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(text: bytes, chunks: list[bytes], key: object, cache: SummaryCache) -> tuple:
        cuts, (one, two, drawn, order) = Cuts(chunks, cache), draws(seed, key)
        if not text or drawn % 100 >= percent or any(m in text for m in markers):
            return text, cuts.count, "plain", None, None
        first, last = sorted((one % (cuts.count + 1), two % (cuts.count + 1)))
        (a, before), (b, until) = cuts.after(first), cuts.after(last)
        prefix, suffix, middle = (m + part for m, part in zip(markers, (text[:a], text[b:], text[a:b])))
        if order % 100 < suffix_first:
            return suffix + prefix + middle, cuts.count, "spm", before, until - before
        return prefix + suffix + middle, cuts.count, "psm", before, until - before

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = SummaryCache()
        for batch in small_batches(batches, text_column):
            data, bounds = text_bytes(batch.column(text_column))
            ends, whole = chunk_ends(data, bounds), data.tobytes()
            at, made = np.searchsorted(ends, bounds, side="right"), []
            for i, key in enumerate(batch.column(id_column).to_pylist()):
                a, b = int(bounds[i]), int(bounds[i + 1])
                edges = [a, *ends[at[i] : at[i + 1]].tolist()]
                chunks = [whole[x:y] for x, y in zip(edges, edges[1:])]
                made.append(rearrange(whole[a:b], chunks, key, cache))
            columns = {name: batch.column(name) for name in batch.schema.names}
            texts, *others = zip(*made)
            columns[text_column] = pa.array([t.decode() for t in texts], batch.schema.field(text_column).type)
            columns |= {name: pa.array(values, pa.string() if kind == "string" else pa.int64()) for (name, kind), values in zip(added.items(), others)}
            yield pa.record_batch(columns)

    return kept.mapInArrow(work, schema)


def restore(text: F.Column, form: F.Column) -> F.Column:
    """The original text from a rearranged one and its form."""

    def between(start: str, end: str) -> F.Column:
        return F.split_part(F.split_part(text, F.lit(start), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(text, F.lit(MIDDLE), F.lit(2))
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
