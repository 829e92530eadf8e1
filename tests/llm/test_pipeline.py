"""The corpus pipeline stage by stage."""

from __future__ import annotations

import corpus_pipeline
from ludus.llm import simhash
from ludus.session import new_run_dir


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    good = corpus_pipeline.keep_good_documents(spark, docs, small)
    assert good.columns == docs.columns
    kept = {r.doc_id for r in good.collect()}
    assert all(i in kept for i, q in labels.items() if q == 1) and not all(i in kept for i in labels)
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, small)
    groups = {r.component_id for r in simhash.near_duplicates(docs, 3, 3).collect()}
    assert sorted(r.doc_id for r in one.collect()) == sorted(groups) and one.columns == docs.columns


def test_filters_tell_rows_with_the_same_id_apart(spark, small):
    """Made-up documents: junk, a copy and two different texts share ids with clean ones."""
    clean = [" ".join(f"{word}{i}" for word in "calm plain words of a text that goes on and on".split()) + "." for i in range(4)]
    junk = "#### $$$$ !!!! #### |||| " * 20
    schema = "doc_id long, text string, lang string, source string"
    rows = [(1, clean[0], "en", "a"), (1, junk, "en", "a"), (2, clean[1], "en", "a"), (None, clean[2], "en", "a")]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(10 + i, i % 2) for i in range(100)], "doc_id long, quality int")
    folder = new_run_dir(spark, "labels")
    labels.write.parquet(f"{folder}/labels.parquet")
    docs = docs.unionByName(spark.createDataFrame([(10 + i, clean[3] if i % 2 else junk, "en", "a") for i in range(100)], schema))
    good = corpus_pipeline.keep_good_documents(spark, docs, folder).filter("doc_id is null or doc_id < 10").collect()
    assert sorted(r.text for r in good) == clean[:3]

    rows = [(1, clean[0]), (2, clean[0]), (2, clean[1]), (3, clean[2]), (3, clean[3]), (3, clean[3])]
    one = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), small)
    assert sorted(tuple(r) for r in one.collect()) == [(1, clean[0]), (2, clean[1]), (3, clean[2]), (3, clean[3])]


def test_pipeline_on_odd_documents(spark, odd_documents, small):
    docs = odd_documents.select("doc_id", "text", "lang", "source")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == ["doc_id", "text", "lang", "source"], name
        assert stage(spark, docs.limit(0), small).count() == 0
    assert docs.filter("doc_id is null").count() == 1 and docs.filter("doc_id = 6").count() == 1


def test_run_packs_the_whole_corpus(spark, small):
    pieces = corpus_pipeline.run(spark, small)
    assert pieces.columns[:3] == ["doc_id", "start", "length"] and pieces.count() > 0
