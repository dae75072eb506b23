"""The filter audit equals running the filters one by one, in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from starboard.llm.filter_audit import audit_filters, positional_counts

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failing(doc, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", doc["text"])
    earlier = any(o["text"] == doc["text"] and o["doc_id"] < doc["doc_id"] for o in docs)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", doc["text"])) > 5 * len(doc["text"]),
            "D": bool(re.search("[#$%&*|]", doc["text"])), "E": earlier}


def brute_force(rows, labels):
    docs = [{"doc_id": i, "text": text or "", "part": source or ""} for i, text, source in rows]
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    fails = {id(d): {f for f, failed in failing(d, docs).items() if failed} for d in docs}
    out = []
    for part in {d["part"] for d in docs}:
        mine = [d for d in docs if d["part"] == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        found = []
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in fails[id(d)]]
                left = [d for d in left if f not in fails[id(d)]]
                removed_by[f] += len(gone)
                failed = [d for d in mine if f in fails[id(d)]]
                found.append((f, [part, "".join(order), step, len(left), len(gone), len(failed) - len(gone),
                                  sum(fails[id(d)] == {f} for d in mine), sum(d["doc_id"] in good for d in gone),
                                  sum(d["doc_id"] in toxic for d in gone)]))
        out += [tuple(row + [removed_by[f]]) for f, row in found]
    return sorted(out)


def made_up_rows(n):
    rng = random.Random(3)
    texts = [None, "", " \n", "word " * 60, "A&B", "é" * 30]
    for _ in range(n):
        words = [f"w{rng.randrange(rng.choice([20, 400]))}" for _ in range(rng.choice([10, 80]))]
        texts.append(" ".join(words) + rng.choice(["", " #", " LOUD LOUD LOUD LOUD LOUD"]))
    texts += rng.choices(texts, k=n)
    return [(i, text, rng.choice(["a", "b", None, ""])) for i, text in enumerate(texts)]


def test_audit_equals_running_every_order(spark):
    rows = made_up_rows(60)
    labels = [(i, i % 2, int(i % 5 == 0)) for i, _, _ in rows if i % 3] + [(4, None, 1), (4, 1, None)]
    docs = spark.createDataFrame([(*r, "extra", "more") for r in rows],
                                 "doc_id long, text string, source string, part string, good string").repartition(3)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == brute_force(rows, labels)


def test_rows_that_share_an_id_are_all_originals(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (2, "a", "s"), (None, "a", "s"), (None, "b", "s")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["kept"], r["removed"]) for r in first] == [(3, 2)]


def test_no_documents(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(no_docs, labels, part="digest").count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 1000])
def test_positional_counts(n):
    words = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    assert positional_counts(words).tolist() == [sum(int(w) >> i & 1 for w in words) for i in range(32)]
