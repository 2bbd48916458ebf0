"""Token files: each document's token ids in a zstandard frame of its own.

A file is a run of independent frames, an index frame with the documents' ids, and a
seek table at the end in the public zstandard seekable format: the compressed and plain
size of every frame and a checksum of its content.  Any zstandard tool can decompress
the whole file, and a reader that wants a few documents decompresses only theirs.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import chain, islice
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.words import slices

END_ID = 1
LEVEL = 3
#: Memory for the words whose tokens an encoder remembers, and what one word takes besides its text.
REMEMBERED_BYTES = 96 << 20
ENTRY_BYTES = 200
#: New words that the tokenizer gets at once; its answers take far more memory than the ids.
WORDS_AT_ONCE = 500
#: Bytes of text that are encoded together.
BATCH_BYTES = 4 << 20

# The format's magic numbers: a skippable frame, the frame of the seek table, the table's end.
_SKIPPABLE = 0x184D2A50
_SEEK_TABLE = 0x184D2A5E
_SEEK_END = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_INDEX = np.dtype([("id", "<i8"), ("known", "u1")])


class WordEncoder:
    """Encodes texts word by word, remembering the tokens of words already seen.

    Only for tokenizers that ignore the case of A-Z, drop white space, leave words of a-z as they
    are, and never join a letter or digit with a mark that follows: there, a text's tokens are those of its words in a row,
    and a word's are those of the word without the marks at its end, and of these marks.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # The same model without the steps that clean and cut texts, which take half of the time.
        self.letters = Tokenizer(self.tokenizer.model)
        self.special = [token["content"] for token in json.loads(tokenizer_json).get("added_tokens") or ()]
        self.known: dict[str, bytes] = {}
        self.size = 0

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian 32-bit integers; null reads as empty."""
        texts = pc.fill_null(texts, "")
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.flatten().dictionary_encode()
        tokens = self._tokens(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        tokens = np.array([*tokens, None], object)[coded.indices.to_numpy()]
        # Special tokens are found in the text as it is, so texts with one are encoded whole.
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
            whole |= pc.match_substring(pc.ascii_lower(texts), token).to_numpy(zero_copy_only=False)
        starts = np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy())].tolist()
        for i, (start, stop) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            yield self._ids([texts[i].as_py()], self.tokenizer)[0] if whole[i] else b"".join(tokens[start:stop].tolist())

    def _tokens(self, words: list[str]) -> list[bytes]:
        """Each word's ids; words that end in marks share those of the word before them."""
        if self.size > REMEMBERED_BYTES:
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
            self.size = sum(map(len, self.known)) + ENTRY_BYTES * len(self.known)
        tokens = [*map(self.known.get, words)]
        parts = {i: self._parts(words[i]) for i, ids in enumerate(tokens) if ids is None}
        new = {*chain.from_iterable(parts.values())}.difference(self.known)
        letters = [word for word in new if word.isascii() and word.isalpha()]
        for tokenizer, found in (self.letters, letters), (self.tokenizer, list(new.difference(letters))):
            for start in range(0, len(found), WORDS_AT_ONCE):
                some = found[start:start + WORDS_AT_ONCE]
                self.known.update(zip(some, self._ids(some, tokenizer), strict=True))
        self.size += sum(map(len, new)) + ENTRY_BYTES * len(new)
        for i, own in parts.items():
            tokens[i] = b"".join([self.known[part] for part in own])
        return tokens

    @staticmethod
    def _parts(word: str) -> tuple[str, ...]:
        """The word without the marks at its end, and these; other accents than Latin-1's may join a mark."""
        plain = word.rstrip(punctuation)
        if len(plain) in (0, len(word)) or plain[-1] > "\xff" or not plain[-1].isalnum():
            return (word,)
        return plain, word[len(plain):]

    @staticmethod
    def _ids(texts: list[str], tokenizer) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (one.ids for one in found)]


@lru_cache(maxsize=1)
def _kept_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, so that a task knows the words of those before it."""
    return WordEncoder(tokenizer_json)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_frames(out, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (id, ids as bytes) pairs to an open file; returns the numbers of documents and of bytes."""
    packer = zstandard.ZstdCompressor(level=LEVEL, write_content_size=True)
    entries, ids, total = [], [], 0
    for doc_id, content in documents:
        frame = packer.compress(content)
        out.write(frame)
        entries.append((len(frame), len(content), _checksum(content)))
        ids.append((doc_id or 0, doc_id is not None))
        total += len(content)
    index = _skippable(_SKIPPABLE, np.array(ids, _INDEX).tobytes())
    out.write(index)
    entries.append((len(index), 0, _checksum(b"")))
    out.write(_skippable(_SEEK_TABLE, np.array(entries, _ENTRY).tobytes()
                         + struct.pack("<IBI", len(entries), _WITH_CHECKSUMS, _SEEK_END)))
    return len(ids), total


def read_frames(file, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(id, bytes of content before it, content) of the wanted documents of an open file, or of all.

    Raises ValueError where a frame's content doesn't have its checksum.
    """
    size = file.size()
    file.seek(size - 9)
    count, flags, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEK_END or not flags & _WITH_CHECKSUMS:
        raise ValueError("no seek table with checksums at the end of the file")
    file.seek(size - 9 - count * _ENTRY.itemsize)
    entries = np.frombuffer(file.read(count * _ENTRY.itemsize), _ENTRY)
    starts = np.cumsum(np.r_[0, entries["packed"].astype(np.int64)])
    before = np.cumsum(np.r_[0, entries["plain"].astype(np.int64)])
    file.seek(int(starts[-2]) + 8)
    ids = np.frombuffer(file.read(int(entries["packed"][-1]) - 8), _INDEX)
    chosen = np.arange(len(ids)) if wanted is None else np.flatnonzero(
        np.isin(ids["id"], list(wanted)) & (ids["known"] == 1))
    unpacker = zstandard.ZstdDecompressor()
    for i in chosen.tolist():
        file.seek(int(starts[i]))
        content = unpacker.decompress(file.read(int(entries["packed"][i])),
                                      max_output_size=int(entries["plain"][i]))
        if _checksum(content) != entries["checksum"][i]:
            raise ValueError(f"frame {i} is damaged")
        yield int(ids["id"][i]) if ids["known"][i] else None, int(before[i]), content


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = END_ID,
                      keep_words: bool = False) -> DataFrame:
    """Encode every whole text and write the ids, in ascending id order, to files in `folder`.

    `folder` is a new folder that all machines share, as a path or a URL.  Null texts are
    empty and have only the end id; null ids come first; repeated rows are written each.
    Returns the list of files (file, part, n_docs, n_tokens), also stored in `folder`.  A task
    that runs twice writes two files, of which the list names one.  With `keep_words`, tasks know
    the words of those before them in their process: faster, but its memory stays taken afterwards.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        batches = slices(batches, "text", BATCH_BYTES)
        first = next(batches, None)
        if first is None:
            return
        encoder, task = (_kept_encoder if keep_words else WordEncoder)(tokenizer), TaskContext.get()

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in chain([first], batches):
                for i, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                    yield i, ids + end

        store, path = pafs.FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            n_docs, size = write_frames(out, encoded())
        yield pa.RecordBatch.from_pydict({"file": [name], "part": [task.partitionId()],
                                          "n_docs": [n_docs], "n_tokens": [size // 4]})

    pafs_store, pafs_path = pafs.FileSystem.from_uri(folder)
    pafs_store.create_dir(pafs_path, recursive=True)
    ordered = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
    files = ordered.mapInArrow(run, "file string, part long, n_docs long, n_tokens long")
    files.write.parquet(f"{folder}/files")
    return documents.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, wanted: Collection[int] | None = None,
                     digests: bool = False) -> DataFrame:
    """The documents in a folder of token files, all or those with the `wanted` ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and either ids
    (array<int>) or, with `digests`, ids_crc32 of their bytes.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    files = files.withColumn("before", before).repartition(max(1, files.count()), "part")
    last = "ids_crc32 long" if digests else "ids array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                rows: list[tuple] = []
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    for doc_id, start, content in read_frames(file, wanted):
                        rows.append((doc_id, row["before"] + start // 4, len(content) // 4,
                                     zlib.crc32(content) if digests else np.frombuffer(content, "<i4")))
                        if len(rows) == 1000:
                            yield _rows(rows)
                            rows = []
                if rows:
                    yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        doc_id, start, n_tokens, content = zip(*rows, strict=True)
        kind = pa.int64() if digests else pa.list_(pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(n_tokens, pa.int64()),
             pa.array(list(content), kind)], ["doc_id", "start", "n_tokens", last.split()[0]])

    return files.mapInArrow(run, f"doc_id long, start long, n_tokens long, {last}")
