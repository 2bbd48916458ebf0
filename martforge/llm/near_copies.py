"""Near-duplicate documents: a Jaccard join on word shingles by chosen paths.

Two texts are linked when they share at least 80% of their five-word shingles.  The join
follows the chosen-path method: every text is put in buckets by sampled minimum hashes of
its shingles, buckets that are too large are split again by further samples, and small ones
are compared by brute force.  A similar pair may part in one run, so several independent
runs are made, enough for the target recall.

The buckets only propose groups.  Each group is then compared exactly, in blocks, so links
are true links, and no pair is ever written out: a text's links are counted where they are
found.  Texts with the same words are one text to the join, however many copies there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from martforge.llm.storage import stored
from martforge.llm.words import (mix, sequence_hashes, shingle_hashes, slices, text_bytes,
                                 word_hashes)
from martforge.operators.components import connected_components

SIMILARITY = 0.8
RECALL = 0.99
#: Minimum hashes kept of each text; their lowest bytes are its sketch.
SAMPLES = 64
#: Share of equal sketch bytes from which texts are compared exactly: five standard
#: deviations below the similarity.
PROPOSE = SIMILARITY - 5 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / SAMPLES)
#: Texts in a bucket that one task splits further by itself, and that it compares directly.
BUCKET = 4096
BRUTE_FORCE = 200
DEPTH = 12
#: Texts on each side of an exact comparison.
BLOCK = 512
#: A similar pair stays together down one run's tree with about this chance or more.
RUN_CHANCE = 0.45

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def first_splits(recall: float = RECALL, similarity: float = SIMILARITY) -> np.ndarray:
    """The samples that bucket the texts at the top of each run's tree: 1/similarity a run on average."""
    runs = math.ceil(math.log(1 - recall) / math.log(1 - RUN_CHANCE))
    return np.random.default_rng(13).permutation(SAMPLES)[:math.ceil(runs / similarity)]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tops = first_splits()
    for batch in slices(batches):
        words, first = word_hashes(*text_bytes(batch.column("text")))
        shingles, at = shingle_hashes(words, first)
        some = np.flatnonzero(np.diff(first))
        keys = sequence_hashes(words, first).view(np.int64)
        least = np.zeros((len(some), SAMPLES), np.uint64)
        if len(some):
            for k, factor in enumerate(_FACTORS):
                least[:, k] = np.minimum.reduceat(shingles * factor, at[some])
        buckets = mix(least[:, tops] + tops.astype(np.uint64)).view(np.int64)
        sketches = (least >> np.uint64(32)).astype(np.uint8)
        of = dict(zip(some.tolist(), range(len(some)), strict=True))
        rows = [of.get(i) for i in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([
            batch.column("id"),
            pa.array(keys, mask=np.array([r is None for r in rows])),
            pa.array([None if r is None else buckets[r] for r in rows], pa.list_(pa.int64())),
            pa.array([None if r is None else sketches[r].tobytes() for r in rows], pa.binary()),
        ], ["id", "key", "buckets", "sketch"])


@F.arrow_udf(LongType())
def _text_key(texts: pa.Array) -> pa.Array:
    """The hash of each text's words; null for null texts and texts without words."""
    keys = [pa.array([], pa.int64())]
    for part in slices(iter([pa.record_batch([texts], ["text"])])):
        words, first = word_hashes(*text_bytes(part.column("text")))
        keys.append(pa.array(sequence_hashes(words, first).view(np.int64), mask=np.diff(first) == 0))
    return pa.concat_arrays(keys)


def _has_words(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))


def _keyed(rows: DataFrame, key: str, text: str) -> DataFrame:
    """The rows whose text has words, with the hash of these."""
    # Else Spark computes the hash once more for a filter on it, in a second Python process of each task.
    return rows.filter(_has_words(text)).withColumn(key, _text_key.asNondeterministic()(text))


def _first_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row for each key.  Tasks drop the others before rows are dealt by key, so no key is crowded."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last()))
    return rows.withColumn("_row", place).filter("_row = 1").drop("_row")


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Rows sorted by an integer key, cut into one batch for each key that has several rows."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)]
        if rest and rest[-1].column(key)[0].as_py() == keys[0]:
            rest.append(batch.slice(0, cuts[1]))
            cuts = cuts[1:]
            if len(cuts) == 1:
                continue
        if sum(part.num_rows for part in rest) > 1:
            yield pa.concat_batches(rest)
        inner = np.flatnonzero(np.diff(cuts[:-1]) > 1)
        for start, stop in zip(cuts[inner].tolist(), cuts[inner + 1].tolist(), strict=True):
            yield batch.slice(start, stop - start)
        rest = [batch.slice(cuts[-2])]
    if sum(part.num_rows for part in rest) > 1:
        yield pa.concat_batches(rest)


def _reachable(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n items, the first item it is connected to; near(i, others) tells i's neighbours."""
    label = np.full(n, -1)
    for i in range(n):
        if label[i] >= 0:
            continue
        label[i] = i
        queue = [i]
        while queue:
            others = np.flatnonzero(label < 0)
            if not len(others):
                break
            j = queue.pop()
            found = others[near(j, others)]
            label[found] = i
            queue += found.tolist()
    return label


def _propose(keys: np.ndarray, sketches: np.ndarray, depth: int, seed: int) -> Iterator[np.ndarray]:
    """Links (text, text) that connect the texts with like sketches in one bucket."""
    if len(keys) <= BRUTE_FORCE or depth == DEPTH:
        label = _reachable(len(keys), lambda i, others: (
            sketches[others] == sketches[i]).sum(1) >= PROPOSE * SAMPLES)
        moved = label != np.arange(len(keys))
        if moved.any():
            yield np.stack([keys[moved], keys[label[moved]]])
        return
    choice = np.random.default_rng(seed)
    for sample in choice.permutation(SAMPLES)[:1 + (choice.random() < 1 / SIMILARITY - 1)].tolist():
        order = np.argsort(sketches[:, sample], kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(sketches[order, sample])) + 1):
            if len(part) > 1:
                yield from _propose(keys[part], sketches[part], depth + 1, seed * 31 + sample + 1)


def _proposed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[np.ndarray] = []
    for group in grouped(batches, "bucket"):
        if group.num_rows > 1:
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8)
            found += _propose(group.column("key").to_numpy(), sketches.reshape(-1, SAMPLES), 0,
                              group.column("bucket")[0].as_py() & 0xFFFFFF)
        if len(found) > 5000:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, 1))), ["a", "b"])
            found = []
    if found:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, 1))), ["a", "b"])


def _split_buckets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split buckets of more than BUCKET texts by further samples.

    Returns the members of buckets that a task can take, and links that join the members of
    any bucket still too large after DEPTH splits, which hold almost equal texts.
    """
    fitting = []
    for _ in range(DEPTH):
        large = members.groupBy("bucket").count().filter(F.col("count") > BUCKET).select("bucket")
        large = stored(large, "large-buckets")
        if large.isEmpty():
            return _union([*fitting, members]), members.limit(0).select(
                F.col("key").alias("a"), F.col("key").alias("b"))
        fitting.append(members.join(large, "bucket", "left_anti"))

        def child(n: int) -> F.Column:
            sample = F.pmod(F.xxhash64("bucket", F.lit(n)), F.lit(SAMPLES)).cast("int")
            return F.xxhash64("bucket", sample, F.expr(
                f"substring(sketch, cast(pmod(xxhash64(bucket, {n}), {SAMPLES}) as int) + 1, 1)"))

        extra = F.pmod(F.xxhash64("bucket", F.lit(2)), F.lit(100)) < round(100 / SIMILARITY - 100)
        members = stored(members.join(large, "bucket", "left_semi").withColumn("bucket", F.explode(
            F.when(extra, F.array(child(0), child(1))).otherwise(F.array(child(0))))), "split-buckets")
    least = members.groupBy("bucket").agg(F.min("key").alias("b"), F.count("*").alias("n"))
    crowded = members.join(least.filter(F.col("n") > BUCKET), "bucket")
    fitting.append(members.join(least.filter(F.col("n") <= BUCKET).select("bucket"), "bucket", "left_semi"))
    return _union(fitting), crowded.select(F.col("key").alias("a"), "b")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets (sorted arrays) share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.r_[True, values[1:] != values[:-1]]
    column = np.cumsum(new) - 1
    often = np.bincount(column) > 1
    kept = often[column]
    column, owner = (np.cumsum(often) - 1)[column[kept]], owner[kept]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(often.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        counts += has @ has.T
    return counts


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each cell of texts: every text's number of true links in it, and links that connect them.

    Numbers come in rows from a text to itself, the connecting links in rows without a number.
    """
    for cell in grouped(batches, "cell"):
        keys, part = cell.column("key").to_numpy(), cell.column("part").to_numpy()
        words, first = word_hashes(*text_bytes(cell.column("text")))
        shingles, at = shingle_hashes(words, first)
        own = sequence_hashes(words, first).view(np.int64) == keys
        chosen = np.flatnonzero(own)[np.unique(keys[own], return_index=True)[1]]
        if len(chosen) < 2:
            continue
        keys, part = keys[chosen], part[chosen]
        sets = [np.unique(shingles[at[i]:at[i + 1]]) for i in chosen.tolist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        shared = shared_counts(sets)
        linked = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-3
        np.fill_diagonal(linked, False)
        across = linked & (part[:, None] != part)
        within = linked & ~across
        label = _reachable(len(keys), lambda i, others, within=within: within[i, others])
        if cell.column("crossed")[0].as_py():
            # The blocks' own cells connect their texts; here, only what they connect is linked.
            pairs = np.unique(np.stack([label[side] for side in np.nonzero(np.triu(across))], 1), axis=0)
            counts, a, b = across.sum(1), keys[pairs[:, 0]], keys[pairs[:, 1]]
        else:
            counts, a, b = within.sum(1), keys, keys[label]
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[keys[some], a]), pa.array(np.r_[counts[some], np.zeros(len(a), np.int64)]),
             pa.array(np.r_[keys[some], b])], ["a", "links", "b"])


def near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: its id, class_id, n_links and n_copies.

    Documents of a class are linked directly or through others; class_id is the least id
    among them.  n_links counts the other texts that are similar to this one, n_copies the
    rows with exactly its words.  A text of fewer than five words is one shingle, so it is
    linked to copies only; null texts and texts without words are classes of their own.
    Repeated rows are copies.  Rows without an id take their class's id.  Other columns are
    ignored.
    """
    signed, classes = _classes(documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")))
    least = classes.groupBy("root").agg(F.min("id").alias("class_id"))
    classes = classes.join(least, "root").select("key", "class_id", "n_links", "n_copies")
    return signed.select("id", "key").join(classes, "key", "left").select(
        F.col("id").alias(doc_id),
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"))


def _classes(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows (id, key) of all texts, and each different text's (key, id, n_copies, n_links, root)."""
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(
        _signed, f"id {id_type}, key long, buckets array<long>, sketch binary"), "signed-texts")
    distinct = stored(signed.filter("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("n_copies"),
        F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch")), "distinct-texts")

    members, crowded = _split_buckets(
        distinct.select("key", "sketch", F.explode("buckets").alias("bucket")))
    # With keys in order, a bucket's texts link to its least key, which buckets often share.
    proposed = members.repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(
        _proposed, "a long, b long").union(crowded)
    groups = connected_components(proposed)

    links, roots = _exact_links(texts, groups)
    return signed, distinct.join(links, "key", "left").join(roots, "key", "left").select(
        "key", "id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "key").alias("root"))


def _exact_links(texts: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare the texts of each proposed group; returns (key, n_links) and (key, root).

    A group larger than a block is dealt into blocks, and every two blocks meet in one cell.
    """
    sizes = stored(groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "group-sizes")
    wanted = groups.join(sizes, "root").select(
        F.col("node").alias("key"), "root", "parts", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    distinct = _first_rows(_keyed(texts, "key", "text"), "key", "id")
    cells = distinct.join(wanted, "key").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
        (F.col("part") != F.col("other")).alias("crossed"), "part", "key", "text")
    # In the cell of a block with itself, crossed is false; in others it is true for all.
    found = stored(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _verified, "a long, links long, b long"), "similar-texts")
    links = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("n_links"))
    return links, connected_components(found).withColumnRenamed("node", "key")


def drop_near_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of each class: the one with the least id; all columns stay.

    Rows without an id come after those with one, and are told apart by their words.  Of texts
    without words, one row stays for each id, and all rows without an id.
    """
    _, classes = _classes(documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")))
    kept = classes.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("least")).select(
        F.col("least.key").alias("_key"))
    distinct = _first_rows(_keyed(documents, "_key", text), "_key", doc_id).join(kept, "_key", "left_semi")
    wordless = documents.filter(~_has_words(text))
    return _union([distinct.drop("_key"), _first_rows(wordless.filter(F.col(doc_id).isNotNull()), doc_id, doc_id),
                   wordless.filter(F.col(doc_id).isNull())])
