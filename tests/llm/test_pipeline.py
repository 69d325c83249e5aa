"""The whole pipeline on small made-up tables: odd rows, copies, benchmark passages, and no rows at all."""

from __future__ import annotations

import os
import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LETTERS = "abdegiklmnoprstu"


def prose(seed: int, words: int = 120) -> str:
    letters = random.Random(seed)
    found = ["".join(letters.choices(LETTERS, k=letters.randrange(3, 10))) for _ in range(words)]
    return " ".join(found).capitalize() + "."


def write(spark, folder: str, rows: list[tuple], items: list[tuple]) -> None:
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))


def test_odd_documents_pass_or_go_as_stages_say(spark, tmp_out):
    texts = {n: prose(n) for n in range(300)}
    item = prose(1000, 60)
    rows = [(n, text, "aa", "one", len(text)) for n, text in texts.items()]
    odd = [None, "", " \n", "word", "*** " * 300, "x" * 300_000, texts[0], texts[0].upper(), f"{texts[1]}\n{item}\n"]
    rows += [(1000 + n, text, None, None, None) for n, text in enumerate(odd)] + [rows[5], (None, prose(2000), None, None, None)]
    write(spark, tmp_out, rows, [(1, item), (2, None), (None, "")])
    mixed = corpus_pipeline.run(spark, tmp_out)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {row.doc_id for row in mixed.collect()}
    # One source weighs as much as it has words, so nearly all clean documents stay.
    assert len(kept & set(texts)) >= 250
    assert not kept & {1000, 1001, 1002, 1003, 1004, 1005, 1006, 1008}
    assert len({0, 1007} & kept) <= 1


def test_stages_take_tables_without_rows(spark, tmp_out):
    write(spark, tmp_out, [], [])
    assert corpus_pipeline.run(spark, tmp_out).collect() == []
    docs = spark.createDataFrame([(1, prose(1), None, None, None)], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tmp_out).columns == docs.columns, name
