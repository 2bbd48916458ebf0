"""A training corpus from raw documents: good, distinct, free of benchmark text, mixed and tokenised.

Each stage takes (spark, docs, root), where root holds the labels and benchmark tables, and
returns a DataFrame that is stored and read again as the next stage's docs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martforge.llm import leaks, mixing, near_copies, quality, token_files
from martforge.llm.queries import read
from martforge.llm.storage import stored
from martforge.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of low quality, as learned from the labelled ones."""
    field = quality.train_field(docs, read(spark, root, "labels"))
    return quality.drop_bad_documents(docs, field)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return leaks.drop_leaks(docs, read(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents so that the sources have their target shares of all words."""
    return mixing.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files and report what can be read from them."""
    folder = new_work_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder, digests=True)


STAGES = [("quality", keep_good), ("near copies", keep_distinct), ("benchmark leaks", drop_leaked),
          ("source mix", mix), ("token files", write_tokens)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
