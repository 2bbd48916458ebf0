"""Document fingerprints: every word-shingle hash below a fixed fraction of the hash range.

Because the threshold is the same for every text, a fingerprint's size follows the
text's length, fingerprints merge by set union, and the share of one text contained
in another can be estimated even when one is a paragraph and the other a book.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from base64 import b64decode, b64encode

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martforge.llm.words import shingle_hashes, slices, text_bytes, word_hashes

#: Share of all shingles that a fingerprint keeps.
FRACTION = 1 / 4
_LIMIT = np.uint64(int(FRACTION * (1 << 64)) - 1)
#: Kept hashes lie below the limit; these bits of them are stored.
_SHIFT = np.uint64(30)


def sketches(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct kept hashes of each text; the smallest one always stays."""
    hashes, first = shingle_hashes(*word_hashes(*text_bytes(column)))
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        own = hashes[a:b]
        kept = own[own <= _LIMIT]
        if b > a and not len(kept):
            kept = own[own.argmin():][:1]
        out.append(np.unique((kept >> _SHIFT).astype("<u4")))
    return out


def to_text(sketch: np.ndarray) -> str:
    return b64encode(sketch.astype("<u4").tobytes()).decode("ascii")


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), "<u4")


def merge(fingerprints: Iterable[str]) -> str:
    """The fingerprint of several texts taken together."""
    parts = [from_text(f) for f in fingerprints]
    return to_text(np.unique(np.concatenate(parts))) if parts else ""


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of the smaller text's shingles that the larger one has; 1 for two empty texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def fingerprint_texts(rows: DataFrame, keep: Sequence[str], texts: Mapping[str, str],
                      compare: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """The `keep` columns, a fingerprint for each text column, and likenesses of text pairs.

    `texts` maps new fingerprint columns to text columns, `compare` new likeness columns
    (0 to 1, containment of the smaller text) to pairs of text columns.  Null reads as the
    empty text, whose fingerprint is the empty string and which is like only another
    empty text.  Texts of the same words have the same fingerprint.  Repeated rows each
    give a row; columns not named are ignored.
    """
    compare = dict(compare or {})
    used = list(dict.fromkeys([*texts.values(), *(c for pair in compare.values() for c in pair)]))
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = ", ".join([f"`{c}` {types[c]}" for c in keep] + [f"`{c}` string" for c in texts]
                       + [f"`{c}` double" for c in compare])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, used[0]):
            own = {c: sketches(batch.column(c)) for c in used}
            columns = [batch.column(c) for c in keep]
            columns += [pa.array([to_text(s) for s in own[c]], pa.string()) for c in texts.values()]
            columns += [pa.array([containment(a, b) for a, b in zip(own[x], own[y], strict=True)],
                                 pa.float64()) for x, y in compare.values()]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *texts, *compare])

    chosen = rows.select(*dict.fromkeys([*keep, *used]))
    return chosen.mapInArrow(run, schema)
