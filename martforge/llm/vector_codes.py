"""Compression of vectors to short codes by product quantisation in exact integers.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry of its codebook.  The search sorts entries by the sum of their components and walks
outward from a part's own sum: the squared gap between the sums, over the number of
components, is never more than the squared distance, so once it exceeds the best distance
no further entry can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first of equally near ones) and the squared distance."""
    width, count = entries.shape[1], len(entries)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    # A part's sum lies between two neighbours; the far ends are never reached by a gap.
    far = np.int64(1) << 40
    sums = np.r_[-far, entries[order].sum(axis=1), far]
    own = parts.sum(axis=1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best = np.full(len(parts), np.iinfo(np.int64).max // (2 * width))
    code = np.full(len(parts), count)
    active = np.arange(len(parts))
    while len(active):
        down, up = own[active] - sums[below[active]], sums[above[active]] - own[active]
        gap = np.minimum(down, up)
        going = (gap < far // 2) & (gap * gap <= best[active] * width)
        active, lower = active[going], (down <= up)[going]
        entry = order[np.where(lower, below[active], above[active]) - 1]
        distance = ((parts[active] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[active]) | ((distance == best[active]) & (entry < code[active]))
        best[active[better]], code[active[better]] = distance[better], entry[better]
        below[active[lower]] -= 1
        above[active[~lower]] += 1
    return code, best


def _largest(width: int) -> int:
    """The largest component for which all sums and squares of a vector fit into 64 bits."""
    return (1 << 28) // width


def integer_vectors(vectors: DataFrame, columns: list[str], vector: str = "embedding", parts: int = PARTS,
                    scale: int = SCALE) -> DataFrame:
    """Store and return `columns` with `ints`, the components times `scale` rounded down.

    Rows whose vector is null, holds a null, NaN or infinite component, or has another length than
    most are left out.  Zeros fill vectors up to a multiple of `parts`.  Components beyond
    2**28 / (components of a part) count as that bound, which keeps all distances exact.
    """
    vectors = vectors.select(*columns, F.col(vector).alias("_vector"))
    sizes = vectors.filter("size(_vector) > 0").groupBy(F.size("_vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    dimension = common["size"] if common else 0
    width = -(-dimension // parts)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sized = pc.fill_null(pc.equal(pc.list_value_length(batch.column("_vector")), dimension), False)
            batch = batch.filter(sized)
            values = batch.column("_vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            values = values.reshape(batch.num_rows, dimension)
            whole = np.isfinite(values).all(axis=1)
            ints = np.zeros((int(whole.sum()), width * parts), np.int32)
            bound = _largest(width)
            ints[:, :dimension] = np.clip(np.floor(values[whole] * scale), -bound, bound)
            batch = batch.filter(pa.array(whole))
            ends = pa.array(np.arange(len(ints) + 1, dtype=np.int32) * ints.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.ListArray.from_arrays(ends, pa.array(ints.ravel()))],
                [*columns, "ints"])

    if not dimension:
        return vectors.limit(0).select(*columns, F.array().cast("array<int>").alias("ints"))
    return stored(vectors.mapInArrow(run, f"{kinds}, ints array<int>"), "vectors")


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """A column of vectors as an array of (row, part, component)."""
    components = column.flatten().to_numpy().astype(np.int64)
    return components.reshape(len(column), parts, len(components) // max(1, len(column) * parts))


def first_entries(vectors: DataFrame, key: str, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray:
    """The starting codebooks, (part, entry, component): the vectors of the smallest different keys.

    Of rows with one key the least vector counts; null keys come last, as one key.
    """
    rows = vectors.select(F.coalesce(key, F.lit((1 << 63) - 1)).alias("key"), "ints")
    found: dict[int, list[int]] = {}
    left = rows
    while len(found) < entries and (top := left.orderBy("key", "ints").limit(entries).collect()):
        for row in top:
            if len(found) < entries:
                found.setdefault(row["key"], row["ints"])
        left = rows.filter(F.col("key") > top[-1]["key"])
    if not found:
        return np.zeros((parts, 0, 0), np.int64)
    return np.array(list(found.values()), np.int64).reshape(len(found), parts, -1).transpose(1, 0, 2)


def improved_entries(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them."""
    parts, count, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((parts, count, width), np.int64), np.zeros((parts, count), np.int64)
        for batch in batches:
            rows = _matrix(batch.column("ints"), parts)
            for part in range(parts):
                code, _ = nearest_entries(rows[:, part], codebooks[part])
                np.add.at(sums[part], code, rows[:, part])
                sizes[part] += np.bincount(code, minlength=count)
        part, entry = np.nonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(sizes[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "size", "sums"])

    tasks = vectors.select("ints").mapInArrow(run, "part long, entry long, size long, sums array<long>")
    totals = [F.sum(F.col("sums")[k].cast("decimal(38, 0)")).alias(f"s{k}") for k in range(width)]
    out = codebooks.copy()
    for row in tasks.groupBy("part", "entry").agg(F.sum("size").alias("size"), *totals).collect():
        out[row["part"], row["entry"]] = [int(row[f"s{k}"]) // row["size"] for k in range(width)]
    return out


def train_codebooks(vectors: DataFrame, key: str, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks fitted to all `vectors` (as `integer_vectors` stores them), (part, entry, component)."""
    codebooks = first_entries(vectors, key, parts, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = improved_entries(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, columns: list[str], codebooks: np.ndarray) -> DataFrame:
    """`columns` with code (two hexadecimal digits for each part) and error, the squared distance."""
    parts = len(codebooks)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*columns).schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("ints"), parts)
            found = [nearest_entries(rows[:, part], codebooks[part]) for part in range(parts)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [codes[k:k + 2 * parts] for k in range(0, len(codes), 2 * parts)]
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(codes, pa.string()), pa.array(error)],
                [*columns, "code", "error"])

    return vectors.select(*columns, "ints").mapInArrow(run, f"{kinds}, code string, error long")
