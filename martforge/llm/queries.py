"""Jobs over a folder of corpus tables: each reads its tables, applies one operator and
returns its result with digests in place of long texts and lists.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import (language, leaks, licences, mixing, near_copies, pages, personal, phrases, quality,
                           repeated_lines, token_files, vector_codes)
from martforge.llm.storage import stored
from martforge.session import new_work_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to files, read them back, and digest what was read."""
    folder = new_work_dir(spark, "tokens")
    token_files.write_token_files(read(spark, root, "documents"), folder,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_words=True)
    return token_files.read_token_files(spark, folder, digests=True)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents' words that lie in benchmark passages, and the items they come from."""
    found = leaks.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", leaks.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a mix with the sources' target weights takes."""
    return mixing.mix_sources(read(spark, root, "documents")).drop("_key", "copies")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near copies and its number of similar texts."""
    return near_copies.near_copies(read(spark, root, "documents"))


def one_in(n: int, remainder: int) -> Column:
    """Whether a document is held out: its id's checksum leaves a remainder; never without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n == remainder, F.lit(False))


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read(spark, root, "documents")
    held_out = one_in(4, 2)
    network = language.train_network(documents.filter(~held_out))
    return language.identify_languages(documents, network, ["doc_id", held_out.alias("held_out")])


def learned_quality(spark: SparkSession, root: str) -> quality.LineField:
    """The quality model learned from four fifths of the labelled documents."""
    known = read(spark, root, "labels").filter(~one_in(5, 0))
    return quality.train_field(read(spark, root, "documents"), known)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document and whether it is good enough to keep."""
    held_out = one_in(5, 0)
    scored = quality.score_quality(read(spark, root, "documents"), learned_quality(spark, root),
                                   ["doc_id", held_out.alias("held_out")])
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold personal data: counts and a digest of exact matches, and all spans."""
    found = personal.find_personal_data(read(spark, root, "documents"), ["doc_id"])
    counts = [personal.count_kind(kind).alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal.spans_text(F.col("exact")), 256).alias("base_sha256"),
                        personal.spans_text(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(read(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licence that each document is, and the licence notices in it."""
    found = licences.scan_licences(read(spark, root, "documents"))
    return found.withColumn("notices", F.array_join("notices", ","))


def vector_codes_with_errors(spark: SparkSession, root: str) -> DataFrame:
    """A short code for every embedding, with its error and that of all embeddings of its label."""
    vectors = vector_codes.integer_vectors(read(spark, root, "embeddings"), ["vec_id", "label"])
    codebooks = vector_codes.train_codebooks(vectors, "vec_id")
    codes = stored(vector_codes.encode_vectors(vectors, ["vec_id", "label"], codebooks), "vector-codes")
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read(spark, root, "documents"))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many documents share, as a digest."""
    kept = repeated_lines.drop_repeated_lines(read(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
