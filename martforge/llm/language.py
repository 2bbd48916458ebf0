"""Language identification by a small convolutional network over bytes.

A text's lower-cased bytes are cut into windows of fixed length.  Filters of several
widths slide over each window, the strongest response of each filter goes to a softmax
over the languages, and a text's language is the one with the highest probability over
all its windows.  The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.words import WORD_BYTES, slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
BYTE_VALUES = 8
#: Labelled texts per language that training uses (about).
SAMPLE_TEXTS = 100
EPOCHS = 8
UNDETERMINED = "und"


def windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's bytes in rows of WINDOW, zero-padded, and each text's first row."""
    sizes = np.diff(at)
    rows = np.maximum(1, -(-sizes // WINDOW))
    first = np.r_[0, np.cumsum(rows)]
    out = np.zeros(first[-1] * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - at[:-1], sizes)] = WORD_BYTES[data]
    return out.reshape(-1, WINDOW), first


class ByteNetwork:
    """Byte values, filters of several widths, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return random.normal(0, 0.3, shape).astype(np.float32)

        self.languages = languages
        width, count = max(WIDTHS), FILTERS * len(WIDTHS)
        # A narrow filter is a wide one whose last weights stay 0.
        self.mask = np.zeros((width * BYTE_VALUES, count), np.float32)
        for k, w in enumerate(WIDTHS):
            self.mask[:w * BYTE_VALUES, k * FILTERS:(k + 1) * FILTERS] = 1
        self.weights = [normal(256, BYTE_VALUES), normal(*self.mask.shape) * self.mask,
                        np.zeros(count, np.float32), normal(count, len(languages)),
                        np.zeros(len(languages), np.float32)]

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response in each window, where it lies, and the filters' inputs."""
        values, filters, bias = self.weights[:3]
        width, n = max(WIDTHS), rows.shape[1] - max(WIDTHS) + 1
        seen = np.concatenate([values[rows[:, k:k + n]] for k in range(width)], axis=2)
        response = (seen.reshape(-1, seen.shape[2]) @ filters).reshape(len(rows), n, -1)
        return response.max(axis=1) + bias, response, seen

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The languages' probabilities for each window."""
        out = np.zeros((len(rows), len(self.languages)), np.float32)
        for start in range(0, len(rows), 32):
            top = self.pooled(rows[start:start + 32])[0]
            out[start:start + 32] = np.maximum(top, 0) @ self.weights[3] + self.weights[4]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def _gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        values, filters, _, dense, bias = self.weights
        top, response, seen = self.pooled(rows)
        place = response.argmax(axis=1)
        active = np.maximum(top, 0)
        scores = active @ dense + bias
        error = np.exp(scores - scores.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        back = (error @ dense.T) * (top > 0)
        at = np.arange(len(rows))[:, None]
        d_filters = np.einsum("nfi,nf->if", seen[at, place], back) * self.mask
        d_values = np.zeros_like(values)
        for k in range(max(WIDTHS)):
            part = filters[k * BYTE_VALUES:(k + 1) * BYTE_VALUES]
            np.add.at(d_values, rows[at, place + k], back[:, :, None] * part.T)
        return [d_values, d_filters, back.sum(0), active.T @ error, error.sum(0)]

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 6) -> None:
        random = np.random.default_rng(seed)
        mean = [np.zeros_like(w) for w in self.weights]
        square = [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for start in range(0, len(rows), 32):
                part, step = order[start:start + 32], step + 1
                for w, m, s, g in zip(self.weights, mean, square, self._gradients(
                        rows[part], labels[part]), strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)


def train_network(labelled: DataFrame, text: str = "text", language: str = "lang") -> ByteNetwork | None:
    """Train on all of about SAMPLE_TEXTS different texts per language; None without labelled text."""
    texts = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).filter(
        "text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, SAMPLE_TEXTS / n)])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    rows = texts.filter(place < F.element_at(share, F.col("lang"))).distinct().collect()
    rows = sorted((r["lang"], r["text"]) for r in rows)
    network = ByteNetwork(sorted(counts))
    data, first = windows(*text_bytes(pa.array([t for _, t in rows], pa.string())))
    labels = np.array([network.languages.index(lang) for lang, _ in rows])
    if len(rows):
        network.train(data, np.repeat(labels, np.diff(first)))
    return network


def identify_languages(documents: DataFrame, network: ByteNetwork | None, keep: list[str | Column],
                       text: str = "text") -> DataFrame:
    """The `keep` columns with lang_pred and score (its probability) for every whole text.

    Null texts, texts without letters, and all texts where there is no network, are `und`
    with score 0.  Repeated rows each give a row; other columns are ignored.
    """
    has_letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    kept = documents.select(*keep, F.when(has_letters, F.col(text)).alias("_text"))
    columns = kept.columns[:-1]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            rows, first = windows(*text_bytes(batch.column("_text")))
            known = batch.column("_text").is_valid().to_numpy(zero_copy_only=False)
            if network is None or not known.any():
                names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            else:
                weight = (rows != 0).sum(axis=1).astype(np.float64) + 1e-9
                sums = np.add.reduceat(network.predict(rows) * weight[:, None], first[:-1])
                sums /= sums.sum(axis=1, keepdims=True)
                names = [network.languages[i] if k else UNDETERMINED
                         for i, k in zip(sums.argmax(axis=1).tolist(), known.tolist(), strict=True)]
                scores = np.where(known, sums.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(names, pa.string()),
                 pa.array(scores, pa.float64())], [*columns, "lang_pred", "score"])

    return kept.mapInArrow(run, schema + ", lang_pred string, score double")
