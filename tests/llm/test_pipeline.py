"""The pipeline from documents to token shards, stage by stage and as a whole."""

from collections import Counter

import corpus_pipeline
from cabtrail.sources.tables import read_table

SCHEMA = "doc_id long, text string, source string, lang string, passes string"


def test_mix_keeps_rows_apart_whose_ids_are_missing_or_repeated(spark, odd):
    rows = [(7, "one two three", "a", None, "x"), (7, "one two three", "a", None, "x"), (7, "four five", "b", "en", None)]
    rows += [(None, f"{i} six seven eight", "abc"[i % 3], None, "y") for i in range(60)] + [(1, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = corpus_pipeline.mixed_documents(spark, docs, odd)
    assert got.columns == docs.columns
    taken, given = Counter(map(tuple, got.collect())), Counter(rows)
    assert all(taken[r] <= 2 * given[r] for r in taken)
    words = sum(len(r[1].split()) * n for r, n in taken.items())
    assert abs(words - 1.5 * sum(len((r[1] or "").split()) for r in rows)) <= 20


def test_stages_keep_the_columns_and_take_empty_tables(spark, odd):
    docs = read_table(spark, odd, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs.limit(0), odd)
        assert got.columns == docs.columns and got.count() == 0


def test_pipeline_over_rows_with_nulls(spark, odd):
    got = corpus_pipeline.run(spark, odd)
    rows = got.orderBy("start").collect()
    assert rows and rows[0].start == 0
    assert all(a.start + a.n_tokens == b.start and a.doc_id <= b.doc_id for a, b in zip(rows, rows[1:], strict=False))
