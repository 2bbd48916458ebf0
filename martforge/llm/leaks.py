"""Benchmark decontamination: exact occurrences of benchmark passages in documents.

A passage is a run of ten consecutive words of a benchmark item (all words of a
shorter item).  Documents are searched for all passages at once with the
Wu-Manber method: a shift table over blocks of a few bytes skips positions where
no passage can end, buckets keyed by the block name the passages that may lie
there, and a direct comparison confirms them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import WORD_BYTES

WINDOW_WORDS = 10
BLOCK_BYTES = 8
#: Benchmark text searched for in one pass over the documents; more takes more passes.
PASS_BYTES = 8 << 20

_TO_WORDS = bytes(b or 0x20 for b in WORD_BYTES.tolist())


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def passages(text: str | None) -> list[bytes]:
    """The item's windows of words, each between single spaces."""
    words = split_words(text)
    if not words:
        return []
    last = max(1, len(words) - WINDOW_WORDS + 1)
    return [b" %b " % b" ".join(words[i:i + WINDOW_WORDS]) for i in range(last)]


class PassageSearch:
    """Finds every occurrence of many byte strings.

    Strings are grouped by length (4-15 bytes, 16-63, ...), because one short
    string would shorten the shifts of all others.
    """

    def __init__(self, strings: set[bytes]):
        groups = defaultdict(list)
        for s in sorted(strings):
            groups[(len(s).bit_length() - 1) // 2].append(s)
        self.groups = [self._tables(group) for group in groups.values()]

    @staticmethod
    def _tables(strings: list[bytes]):
        length = min(map(len, strings))
        block = min(BLOCK_BYTES, length)
        shift: dict[bytes, int] = {}
        buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for s in strings:
            for end in range(block, length + 1):
                piece = s[end - block:end]
                shift[piece] = min(shift.get(piece, length), length - end)
            buckets[s[length - block:length]].append(s)
        return length, block, shift, dict(buckets)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """(start, string) of every occurrence."""
        for length, block, shift, buckets in self.groups:
            end, size, farthest = length, len(text), length - block + 1
            while end <= size:
                piece = text[end - block:end]
                step = shift.get(piece, farthest)
                if step:
                    end += step
                    continue
                for s in buckets[piece]:
                    if text.startswith(s, end - length):
                        yield end - length, s
                end += 1


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def _search(owners: dict[bytes, list[str]]):
    """A pass over (id, text, n_words, hits, items) that adds what these passages hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = PassageSearch(set(owners))
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            counts, hits, items = [], [], []
            before = zip(columns["hits"].to_pylist(), columns["items"].to_pylist(), strict=True)
            for text, (had, known) in zip(columns["text"], before, strict=True):
                words = split_words(text.as_py())
                counts.append(len(words))
                line = b" %b " % b" ".join(words)
                found = list(search.find(line)) if words else []
                if found:
                    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
                    first = np.searchsorted(gaps, [start for start, _ in found])
                    had = _merged([(r["start"], r["stop"]) for r in had] + [
                        (int(i), int(i) + s.count(b" ") - 1)
                        for i, (_, s) in zip(first, found, strict=True)])
                    had = [{"start": a, "stop": b} for a, b in had]
                    known = sorted({*known, *(item for _, s in found for item in owners[s])})
                hits.append(had)
                items.append(known)
            columns |= {"n_words": pa.array(counts, pa.int64()),
                        "hits": pa.array(hits, batch.schema.field("hits").type),
                        "items": pa.array(items, batch.schema.field("items").type)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return run


def _passes(items: DataFrame, item_id: str, text: str) -> Iterator[dict[bytes, list[str]]]:
    """The benchmark's passages with the ids of their items, a bounded part at a time."""
    owners: dict[bytes, list[str]] = defaultdict(list)
    size = 0
    rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    for row in rows.toLocalIterator():
        for passage in passages(row["text"]):
            owners[passage] += [row["item"]] if row["item"] is not None else []
            size += len(passage)
        if size > PASS_BYTES:
            yield dict(owners)
            owners, size = defaultdict(list), 0
    yield dict(owners)


def _clean(owners: dict[bytes, list[str]]):
    """A filter that drops the rows whose `_text` holds one of the passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = PassageSearch(set(owners))
        for batch in batches:
            keep = [next(search.find(b" %b " % b" ".join(split_words(t.as_py()))), None) is None
                    for t in batch.column("_text")]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return run


def drop_leaks(documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no passage of any benchmark item."""
    rows = documents.select(F.struct(*(documents[f"`{c}`"] for c in documents.columns)).alias("row"),
                            F.col(text).alias("_text"))
    for owners in _passes(items, item_id, item_text):
        rows = rows.mapInArrow(_clean(owners), rows.schema)
    return rows.select("row.*")


def find_leaks(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document row: its id, n_words, the word ranges hit and the ids of leaked items.

    `hits` holds merged (start, stop) word ranges, `items` the distinct item ids as
    sorted strings.  Null or empty texts have no words and no hits; items without words
    match nothing; an item without an id still marks words but is not listed.  Repeated
    rows each give their own row, and other columns are ignored.
    """
    found = documents.select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start:bigint,stop:bigint>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"))
    for owners in _passes(items, item_id, item_text):
        found = found.mapInArrow(_search(owners), found.schema)
    return found.select(F.col("id").alias(doc_id), "n_words", "hits", "items")


def hit_words() -> F.Column:
    """The number of a document's words inside leaked passages."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
