"""Removal of lines that many documents share, such as menus, notices and signatures.

Every document's distinct lines are exploded, normalised and hashed; lines found in many
documents are dropped, and each document is put together again from its other lines, in
order.  Texts cross the network once; only hashes and positions take part in the counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored

#: A line found in at least this many documents is dropped from all of them.
MIN_DOCUMENTS = 10
#: Lines with shorter keys, such as empty ones, always stay.
MIN_LENGTH = 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What lines are compared by: no white space at the ends, and A-Z in lower case."""
    return F.btrim(F.translate(line, CAPITALS, CAPITALS.lower()), F.lit(WHITE_SPACE))


def _digest(text: str, names: tuple[str, str]) -> list[Column]:
    """Two independent 64-bit hashes of a text."""
    return [F.xxhash64(F.lit(seed), F.col(text)).alias(name) for seed, name in enumerate(names)]


def drop_repeated_lines(documents: DataFrame, text: str = "text", spread: str = "doc_id",
                        min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH) -> DataFrame:
    """The documents without the lines that at least `min_documents` of them hold.

    Returns all columns, with `text` rebuilt, and n_lines and n_dropped (which replace
    columns of these names).  Every row counts as a document of its own, repeated rows too,
    and gives one row.  Null and empty texts have one empty line, and read as empty
    afterwards; so does a text that loses all its lines.  `spread` names a column that
    differs between most rows: it deals equal texts out to several tasks and changes no result.
    """
    rows = documents.select(F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text"),
                            F.xxhash64(spread).alias("near"))
    rows = rows.select("row", "near", "text", *_digest("text", ("t1", "t2")))
    keys = F.transform(F.split("text", "\n", -1), line_key)
    long_enough = F.length("key") >= min_length

    common = (rows.select(F.explode(F.array_distinct(keys)).alias("key")).filter(long_enough)
              .groupBy(*_digest("key", ("k1", "k2"))).agg(F.count(F.lit(1)).alias("documents"))
              .filter(F.col("documents") >= min_documents).select("k1", "k2"))
    # Stored, so that Spark knows its size and can split the join where a line is very common.
    common = stored(common, "common-lines")
    places = (rows.select("near", "t1", "t2", F.posexplode(keys).alias("place", "key")).filter(long_enough)
              .select("near", "t1", "t2", "place", *_digest("key", ("k1", "k2"))))
    dropped = places.join(common, ["k1", "k2"]).groupBy("near", "t1", "t2").agg(
        F.collect_set("place").alias("dropped"))

    # The lines are split before the join, so that they are not split again for each line kept.
    lines = rows.select("row", "near", "t1", "t2", F.split("text", "\n", -1).alias("lines"))
    marked = lines.join(dropped, ["near", "t1", "t2"], "left").withColumn(
        "dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    rebuilt = F.array_join(F.transform(stay, lambda place: F.col("lines")[place]), "\n")
    own = ("n_lines", "n_dropped")
    return marked.select(
        *[rebuilt.alias(text) if c == text else F.col("row")[c].alias(c) for c in documents.columns if c not in own],
        F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"))
