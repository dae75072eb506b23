"""Importance resampling against a plain version, and the n-gram table against a Counter."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash

from starboard.llm.resampling import Spans, bucket_counts, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, size=2):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + k]) for k in range(1, size + 1) for i in range(len(words) - k + 1)]


def buckets(texts, n_buckets, size=2):
    return Counter(crc32(f.encode()) % n_buckets for text in texts for f in features(text, size)[1])


def plain_resample(docs, target, n_buckets=10_000, percent=25):
    s, t = (buckets(texts, n_buckets) for texts in ([text for _, text in docs], target))
    all_s, all_t = sum(s.values()) + n_buckets, sum(t.values()) + n_buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows, candidates = [], []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gain(crc32(f.encode()) % n_buckets) for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None])
        if len(words) >= 20:
            candidates.append(rows[-1])
    candidates.sort(key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(candidates[:percent * len(candidates) // 100], 1):
        row[4] = rank
    return rows


def sortable(rows):
    return sorted([tuple(r) for r in rows], key=repr)


def test_equals_a_plain_version(spark, odd_docs):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["The", "cat", "naïve", "x1", "日本語の長い長い長い文章", "sat-on", "mat"]) for _ in range(rng.randrange(60)))
             for _ in range(300)]
    docs = [(i, text) for i, text in enumerate(texts)] + [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    target = ["the cat sat on the mat", None, "The CAT x1"]
    found = resample(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, row int").repartition(5),
                     spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sortable(found.collect()) == sortable(plain_resample(docs, target))


def test_no_documents(spark, no_docs):
    assert resample(no_docs, no_docs).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3])
def test_bucket_counts(spark, odd_docs, size):
    texts = [r["text"] for r in odd_docs.collect()]
    expected = buckets(texts, 50, size)
    assert bucket_counts(odd_docs, size, 50).tolist() == [expected[b] for b in range(50)]


def test_span_hashes_and_comparison():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 2, 400, dtype=np.uint8).tobytes() + bytes(8)
    starts = rng.integers(0, 320, 3000)
    spans = Spans(data, starts, starts + rng.integers(0, 80, 3000) // rng.integers(1, 20, 3000))
    texts = [data[a:b] for a, b in zip(spans.starts, spans.ends)]
    assert spans.hashes().tolist() == [xxhash.xxh64_intdigest(t) for t in texts]
    a, b = rng.integers(0, 3000, (2, 20_000))
    assert spans.equal(a, b).tolist() == [texts[i] == texts[j] for i, j in zip(a, b)]
