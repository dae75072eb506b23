"""The corpus pipeline from end to end, on made-up documents."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, docs, labels=(), benchmark=()):
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    question = prose(20)
    clean = [prose(80) for _ in range(12)]
    shared = "A line that is in many documents"
    docs = [*clean, "too short", prose(3) + " again" * 100, f"{prose(60)} {question} {prose(60)}",
            clean[0] + " changed", clean[1], *(f"{shared}\n{prose(70)}" for _ in range(4))]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(docs)]
    out = corpus_pipeline.run(spark, tables(spark, tmp_path, rows, benchmark=[(1, question)]))
    lines = [text.split("\n")[1] for text in docs[-4:-1]] + [docs[-1]]
    expected = dict(enumerate(clean)) | dict(enumerate(lines, len(docs) - 4))
    assert {r["doc_id"]: r["decoded_sha256"] for r in out.collect()} == {i: digest(t) for i, t in expected.items()}


def test_stages_keep_the_columns_and_take_odd_rows(spark, tmp_path):
    folder = tables(spark, tmp_path, [(i, text, None, None, None) for i, text in ODD_TEXTS], benchmark=[(None, None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        assert result.count() <= len(ODD_TEXTS)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).count() == 0
