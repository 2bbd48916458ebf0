"""Mining of phrases: words that occur together far more often than chance would have it.

Each word starts exactly one window of three words, padded where its piece of text ends.
Only these longest windows are counted; a ROLLUP then adds them up to the counts of their
first two words, of single words and of all words, so no shorter phrase is ever exploded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored
from martforge.llm.words import slices, text_bytes

MIN_COUNT = 10
#: A phrase gives way to a longer one that has at least this percentage of its occurrences.
COVERED_PERCENT = 50
BEST = 2000
#: Phrases of a language are ranked in this many parts first, so that no task ranks them all.
PARTS = 16
#: Bytes of text whose windows are counted together before they are sent.
COMBINED_BYTES = 8 << 20
UNDETERMINED = "und"

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
GAPS = b" \t"


def _byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte: its lower case, whether it is part of a word, and whether it ends a piece."""
    lower = np.arange(256, dtype=np.uint8)
    lower[0x41:0x5B] += 32
    ends = np.isin(lower, list(PIECE_ENDS))
    return lower, ~ends & ~np.isin(lower, list(GAPS)), ends


LOWER, IN_WORD, ENDS_PIECE = _byte_tables()


def _words(data: np.ndarray, at: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts, the text of each, and a number that differs between pieces."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = IN_WORD[data]
    before = np.r_[False, inside[:-1]]
    before[at] = False
    starts = np.flatnonzero(inside & ~before)
    lengths = np.add.reduceat(inside[:-1], starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [
        None, pa.py_buffer(np.r_[0, np.cumsum(lengths)]), pa.py_buffer(LOWER[data[inside[:-1]]])])
    text = np.searchsorted(at, starts, "right") - 1
    return words, text, text + np.cumsum(ENDS_PIECE[data])[starts]


def _joined(*columns: pa.Array, by: str) -> pa.Array:
    return pc.binary_join_element_wise(*columns, pa.scalar(by, pa.large_string()))


def count_windows(languages: pa.Array, texts: pa.Array) -> pa.RecordBatch | None:
    """The padded three-word windows of some texts, by their first two words; None without words."""
    words, text, piece = _words(*text_bytes(texts))
    n = len(words)
    if n == 0:
        return None
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(1, len(order) + 1)
    # Code 0 is the padding; the others follow the words' order.
    names = pa.concat_arrays([pa.array([""], pa.large_string()), coded.dictionary.take(pa.array(order))])
    columns = [rank[coded.indices.to_numpy()]]
    for step in (1, 2):
        column = np.zeros(n, np.int64)
        column[:max(0, n - step)] = np.where(piece[step:] == piece[:max(0, n - step)], columns[0][step:], 0)
        columns.append(column)
    spoken = languages.dictionary_encode()
    languages_of = spoken.indices.to_numpy()[text].astype(np.int64)
    size = len(names)
    pairs, pair = np.unique((languages_of * size + columns[0]) * size + columns[1], return_inverse=True)
    windows, counts = np.unique(pair * size + columns[2], return_counts=True)
    pair, third = np.divmod(windows, size)
    rest, second = np.divmod(pairs, size)
    language, first = np.divmod(rest, size)
    # One row holds all third words of a pair, each followed by its number where that is not 1.
    third, many = names.take(pa.array(third)), pa.array(counts > 1)
    third = pc.if_else(many, _joined(third, pa.array(counts).cast(pa.large_string()), by="\t"), third)
    ends = pa.array(np.searchsorted(pair, np.arange(len(pairs) + 1)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [spoken.dictionary.take(pa.array(language)).cast(pa.string()),
         _joined(names.take(pa.array(first)), names.take(pa.array(second)), by=" ").cast(pa.string()),
         pc.binary_join(pa.ListArray.from_arrays(ends, third), pa.scalar(" ", pa.large_string())).cast(pa.string())], ["lang", "pair", "thirds"])


def frequent_phrases(documents: DataFrame, text: str = "text", language: str = "lang",
                     min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, words, n) of all phrases of one to three words found `min_count` times or more.

    The row with 0 words counts all words of a language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", COMBINED_BYTES):
            counted = count_windows(batch.column("lang"), batch.column("text"))
            if counted is not None:
                yield counted

    texts = documents.select(F.coalesce(language, F.lit(UNDETERMINED)).alias("lang"), F.col(text).alias("text"))
    pairs = texts.mapInArrow(run, "lang string, pair string, thirds string")
    # Dealt by their first two words, windows are added up and compared with no second shuffle.
    windows = pairs.repartition("lang", "pair").select("lang", "pair", F.explode(F.split("thirds", " ")).alias("third"))
    number = F.coalesce(F.get(F.split("third", "\t"), F.lit(1)).cast("long"), F.lit(1))
    windows = windows.groupBy("lang", "pair", F.substring_index("third", "\t", 1).alias("w3")).agg(
        F.sum(number).alias("n"))
    # Words that only continue rare phrases become padding, which changes no frequent phrase's count.
    of_pair = F.sum("n").over(Window.partitionBy("lang", "pair"))
    windows = windows.withColumn("of_pair", of_pair).select(
        "lang", F.substring_index("pair", " ", 1).alias("w1"),
        F.when(F.col("of_pair") >= min_count, F.substring_index("pair", " ", -1)).otherwise("").alias("w2"),
        F.when(F.col("n") >= min_count, F.col("w3")).otherwise("").alias("w3"), "n")
    words = F.lit(3) - F.grouping("w1") - F.grouping("w2") - F.grouping("w3")
    sums = windows.rollup("lang", "w1", "w2", "w3").agg(F.sum("n").alias("n"), words.alias("words"))
    last = F.element_at(F.array(F.lit("all"), "w1", "w2", "w3"), (F.col("words") + 1).cast("int"))
    return sums.filter((F.col("n") >= min_count) & F.col("lang").isNotNull() & (last != "")).select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "words", "n")


def _first_rows(rows: DataFrame, groups: list, order: list, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= n)


def mine_phrases(documents: DataFrame, text: str = "text", language: str = "lang", min_count: int = MIN_COUNT,
                 covered_percent: int = COVERED_PERCENT, best: int = BEST) -> DataFrame:
    """The `best` phrases of two or three words of each language, by how strongly they hold together.

    A phrase found a times, cut into parts found l and r times, scores a*a*1000000/(l*r),
    rounded down, at its weakest cut (the first of equal ones).  Phrases that lie in a longer
    one with `covered_percent` of their occurrences are left out.  Case of A-Z is ignored,
    punctuation and line ends separate pieces, and phrases do not cross them.  A null text has no
    words, a null language is `und`, and every row counts, repeated ones too.  Returns lang,
    rank, phrase, a, l, r, n (all words of the language) and score.
    """
    counts = stored(frequent_phrases(documents, text, language, min_count), "phrases")
    phrases = counts.filter("words >= 2").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"),
                             "right": F.expr("substring_index(phrase, ' ', cut - cast(words as int))")})
    for side, count in (("left", "l"), ("right", "r")):
        part = counts.filter("words in (1, 2)").select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(part, ["lang", side])
    # Decimals of 38 digits keep the products exact for counts of up to 16 digits.
    score = F.expr("cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) * 1000000"
                   " div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    inner = F.array(F.expr("substring_index(phrase, ' ', 2)"), F.expr("substring_index(phrase, ' ', -2)"))
    longer = phrases.filter("words = 3").select("lang", F.explode(inner).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))
    left = left.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    left = _first_rows(left, ["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], order, best)
    left = _first_rows(left, ["lang"], order, best)
    total = counts.filter("words = 0").select("lang", "n")
    return left.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
