"""Every stage keeps the columns of documents and acts on what the one before it left."""

import os

import corpus_pipeline


def test_stages_on_a_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, step in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stage(step(spark, docs, folder), "test")
        assert docs.columns == first.columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.5 * counts[0]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert packed.join(docs, "doc_id", "left_anti").count() == 0 < packed.count()


def test_odd_documents(spark, documents, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    odd = documents([(1, None), (1, None), (None, "a b"), (2, ""), (3, "x " * 9000)])
    empty = odd.where("false")
    for _, step in corpus_pipeline.STAGES:
        odd, empty = (corpus_pipeline.stage(step(spark, d, folder), "test") for d in (odd, empty))
        assert empty.count() == 0


def test_one_row_of_each_group_stays(spark, documents, data_dir):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")), (2, text("c")), (2, text("c") + " end"), (None, text("c")),
            (3, text("d")), (3, text("e")), (5, text("f")), (4, text("f")), (6, None), (6, None), (7, "")]
    docs = documents(rows)
    for _, step in corpus_pipeline.STAGES[1:3]:
        docs = corpus_pipeline.stage(step(spark, docs, data_dir), "test")
        got = sorted((r["doc_id"] or 0, (r["text"] or "-")[0]) for r in docs.collect())
        assert got == [(0, "b"), (1, "a"), (2, "c"), (3, "d"), (3, "e"), (4, "f"), (6, "-"), (7, "-")]


def test_a_passage_of_several_documents_stays_once(spark, documents, data_dir):
    text = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    rows = [(2, text("a", 50)), (1, f"{text('b', 90)} {text('a', 50)} {text('c', 90)}"), (3, f"{text('d', 40)} {text('c', 90)}")]
    docs = documents(rows)
    for _, step in corpus_pipeline.STAGES[1:3]:
        docs = corpus_pipeline.stage(step(spark, docs, data_dir), "test")
    assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == [(1, rows[1][1]), (3, text("d", 40) + " ")]
