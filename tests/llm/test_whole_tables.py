"""Every corpus query and the pipeline on whole tables that hold odd rows, and on empty ones."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowsmith.llm import queries

#: Columns with names that the operators use themselves.
CLASHING = ["row", "count", "kept", "size", "draw", "print", "root", "target", "position", "content", "words", "length",
            "template", "slice", "part", "a", "key", "copy", "verdict", "_verdict", "passes", "last_draw", "quality",
            "kind", "text_key", "__id", "__text", "__source"]
PROSE = "the river runs past the old mill and the children watch small boats drift under the stone bridge"
TEXTS = [None, "", " \n\t", PROSE, PROSE, PROSE.upper(), PROSE + " today", "a short one", "\U0001f642 é 日本 " * 9,
         " ".join(f"w{i % 997}" for i in range(30000)), *(f"{PROSE} in the year {i} {i * 7}" for i in range(20))]
PER_DOCUMENT = [queries.document_quality, queries.source_mix, queries.near_duplicate_documents,
                queries.document_tokens, queries.duplicate_documents, queries.document_secrets,
                queries.infill_documents, queries.aligned_tokenizers, queries.similar_documents]


def write_tables(spark, folder, documents, labels, pages):
    for name, schema, rows in (
            ("documents", "doc_id long, text string, lang string, source string, n_chars long", documents),
            ("labels", "doc_id long, quality int, toxic int", labels),
            ("pages", "page_id long, url string, html string", pages)):
        clashing = [c for c in CLASHING if f" {c} " not in schema]
        rows = [(*r, *[None] * len(clashing)) for r in rows]
        spark.createDataFrame(rows, schema + "".join(f", `{c}` string" for c in clashing)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    documents = [(i, t, None, None if i % 4 == 0 else f"s{i % 3}", None) for i, t in enumerate(TEXTS)]
    documents += [documents[3], documents[0], (None, PROSE, None, "s1", None), (None, None, None, None, None)]
    labels = [(i, i % 2, 0) for i in range(3, len(TEXTS))] + [(None, 1, 0), (5, None, None), (999, 1, 0)]
    pages = [(1, None, PROSE * 20), (2, "u", PROSE * 20), (3, "u", None), (4, None, ""), (4, None, "")]
    base = tmp_path_factory.mktemp("tables")
    return (write_tables(spark, f"{base}/odd", documents, labels, pages), len(documents), len(pages),
            write_tables(spark, f"{base}/empty", [], [], []))


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda q: q.__name__)
def test_one_row_for_each_document(spark, folders, query):
    odd, n, _, empty = folders
    found = query(spark, odd).collect()
    assert len(found) == n
    assert sum(r["doc_id"] is None for r in found) == 2
    assert query(spark, empty).collect() == []


def test_archives_licenses_and_packing(spark, folders):
    odd, n, n_pages, empty = folders
    assert queries.archived_pages(spark, odd).count() == n_pages
    assert queries.document_licenses(spark, odd).count() == 0
    pieces = queries.packed_sequences(spark, odd)
    assert pieces.filter("piece = 0").count() == n
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
    for query in (queries.archived_pages, queries.document_licenses, queries.packed_sequences):
        assert query(spark, empty).collect() == []


def test_pipeline_stages(spark, folders):
    odd, _, _, empty = folders
    docs = queries.table(spark, odd, "documents")
    good = corpus_pipeline.reject_bad_quality(spark, docs, odd)
    assert good.columns == docs.columns
    assert good.filter("text is null or length(text) < 20").count() == 0
    apart = corpus_pipeline.drop_exact_copies(spark, docs, odd)
    assert apart.columns == docs.columns
    kept = [r["doc_id"] for r in apart.select("doc_id").collect()]
    assert {3, 5, 6, 7, 8, 9} <= set(kept) and 4 not in kept and None not in kept
    assert len(kept) == len(set(kept)) == len(TEXTS) - 3
    near = corpus_pipeline.drop_near_copies(spark, apart, odd)
    assert near.columns == docs.columns and 0 < near.count() < len(kept)
    mixed = corpus_pipeline.mix_sources(spark, docs, odd)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert corpus_pipeline.run(spark, odd).count() > 0
    assert corpus_pipeline.run(spark, empty).collect() == []
