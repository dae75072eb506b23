"""Bootstrapping contexts of personal data.  All members, numbers and keys are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from starboard.llm.personal_data import find_personal_data

RNG = random.Random(9)
WORDS = "the river in a town was cold and we went in with our dogs".split()


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def numbers(n):
    return [f"{RNG.randrange(10**9, 10**10)}" for _ in range(n)]


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return [[text[e["start"]:e["end"]] for e in r["entities"] if e["kind"] == "id"]
            for text, r in zip(texts, find_personal_data(docs).orderBy("doc_id").collect())]


def test_most_values_after_a_context_are_unknown(spark):
    known, unknown = [f"+1 555 {n[:7]}" for n in numbers(12)], numbers(28)
    texts = [f"{prose(20)} Phone: {value} {prose(20)}" for value in known + unknown]
    assert found(spark, texts) == [[]] * 12 + [[n] for n in unknown]


def test_common_words_vouch_for_nothing(spark):
    # cards and other numbers stand after "in", as most other words do
    texts = [f"{prose(60)} in {value} {prose(60)}" for value in ["4111 1111 1111 1111", "5500 0000 0000 0004"] * 10 + numbers(20)]
    assert found(spark, texts) == [[]] * 40


def test_found_values_reveal_further_contexts(spark):
    # the second context shares its members with the first and has no known entity of its own
    ids = [f"MB-{n}" for n in numbers(20)]
    texts = [f"account of member{i}@example.com {prose(5)}" for i in range(40)]
    texts += [f"account of {x} {prose(5)}" for x in ids[:12]] + [f"badge no. {x} {prose(5)}" for x in ids]
    assert found(spark, texts) == [[]] * 40 + [[x] for x in ids[:12] + ids]


@pytest.mark.parametrize("shown", [True, False])
def test_keys_are_weak_seeds(spark, shown):
    # keys count if they share a context, but not as single strings in running text
    keys = [hashlib.sha256(str(i).encode()).hexdigest()[:40] for i in range(8)]
    texts = [f"{prose(30)} {'api_key: ' if shown else ''}{key} {prose(30)}" for key in keys]
    assert found(spark, texts) == [[key] if shown else [] for key in keys]
