"""The jobs over whole corpus tables, against plain versions or held-out labels, and the pipeline."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from martforge.llm import queries
from martforge.llm.near_copies import near_copies
from tests.conftest import data_dir
from tests.llm import test_phrases, test_repeated_lines, test_vector_codes

SMALL = data_dir("sf0.001")


@pytest.fixture(scope="module")
def documents(spark):
    return {r.doc_id: r for r in queries.read(spark, SMALL, "documents").collect()}


def test_distinct_lines(spark, documents):
    want = test_repeated_lines.brute_force([d.text for d in documents.values()], 10)
    got = {r.doc_id: (r.kept_sha256, r.n_lines, r.n_dropped) for r in queries.distinct_lines(spark, SMALL).collect()}
    assert got == {i: (hashlib.sha256(text.encode()).hexdigest(), *numbers)
                   for i, (text, *numbers) in zip(documents, want, strict=True)}


def test_collocations(spark, documents):
    want = test_phrases.brute_force([(d.lang, d.text) for d in documents.values()], 10, 50, 2000)
    assert sorted(map(tuple, queries.collocations(spark, SMALL).collect())) == want


def test_vector_codes_with_errors(spark):
    rows = queries.read(spark, SMALL, "embeddings").collect()
    want, books = test_vector_codes.brute_force([(r.vec_id, r.embedding) for r in rows], size=64)
    got = queries.vector_codes_with_errors(spark, SMALL).collect()
    assert sorted((str(r.vec_id), r.code, r.error) for r in got) == want
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels, sums = {r.vec_id: r.label for r in rows}, {}
    for r in got:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert all((r.label_error, r.codebooks_sha256) == (sums[labels[r.vec_id]], digest) for r in got)


def test_held_out_languages_and_quality(spark, documents):
    found = [r for r in queries.text_languages(spark, data_dir("sf0.01")).collect() if r.held_out]
    lang = {r.doc_id: r.lang for r in queries.read(spark, data_dir("sf0.01"), "documents").collect()}
    known = [r for r in found if lang[r.doc_id]]
    assert sum(r.lang_pred == lang[r.doc_id] for r in known) >= 0.98 * len(known) > 0
    labels = {r.doc_id: r.quality for r in queries.read(spark, data_dir("sf0.01"), "labels").collect()}
    scored = [r for r in queries.text_quality(spark, data_dir("sf0.01")).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in scored) >= 0.95 * len(scored) > 0


@pytest.mark.parametrize("name", ["licence_scan", "personal_data", "source_mix", "token_file_digests",
                                  "benchmark_leaks", "similar_documents"])
def test_one_row_for_each_document(spark, documents, name):
    got = getattr(queries, name)(spark, SMALL).collect()
    assert sorted(r.doc_id for r in got) == sorted(documents)


def test_pipeline(spark, documents):
    got = corpus_pipeline.run(spark, SMALL).collect()
    ids = {r.doc_id for r in got}
    assert ids and ids < set(documents) and sum(r.n_tokens for r in got) > 0
    classes = {r.doc_id: r.class_id for r in near_copies(queries.read(spark, SMALL, "documents")).collect()}
    leaked = {r.doc_id for r in queries.benchmark_leaks(spark, SMALL).collect() if r.contaminated}
    assert len({classes[i] for i in ids}) == len(ids) and not ids & leaked
