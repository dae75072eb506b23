"""Draw documents that look like a target corpus, by importance resampling.

Documents are bags of n-grams, and n-grams fall into a fixed number of hash
buckets.  A bucket's gain says how much more common it is in the target than in
the corpus; a document's weight is the mean gain of its n-grams.  Adding Gumbel
noise to the weights and keeping the highest scores draws documents without
replacement in proportion to their importance.

Inside a task, the n-grams of a batch are interned in an open-addressed NumPy
table, so each distinct one is assigned to its bucket once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starboard.config import ship_package
from starboard.llm.hashing import slices
from starboard.llm.tables import written

#: Lower-case ASCII letters, digits and all bytes beyond ASCII make words; the rest is blank.
_BLANK = 32
_WORD_BYTES = np.full(256, _BLANK, np.uint8)
_WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
_WORD_BYTES[65:91] = np.arange(97, 123)

#: N-grams of this many words are interned at once.
_BLOCK = 1 << 16

# The constants of xxHash64.
_P1, _P2, _P3, _P4, _P5 = map(np.uint64, (11400714785074694791, 14029467366897019727, 1609587929392839161,
                                          9650029242287828579, 2870177450012600261))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Spans:
    """Many spans of a text, to hash and to compare at once.  The text ends in 8 spare bytes."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.ends, self.sizes = data, starts, ends, ends - starts
        self._read8 = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def of(self, i: np.ndarray) -> Iterator[bytes]:
        """The bytes of some spans, one by one."""
        return map(self.data.__getitem__, map(slice, self.starts[i].tolist(), self.ends[i].tolist()))

    def hashes(self) -> np.ndarray:
        """The xxHash64 of every span."""
        sizes = self.sizes.astype(np.uint64)
        h, at = _P5 + sizes, self.starts.copy()
        for _ in range(3):
            whole = np.flatnonzero(self.ends - at >= 8)
            lane = _turned(self._read8[at[whole]] * _P2, 31) * _P1
            h[whole] = _turned(h[whole] ^ lane, 27) * _P1 + _P4
            at[whole] += 8
        rest = self._read8[np.minimum(at, len(self._read8) - 1)]
        half = np.flatnonzero(sizes & np.uint64(4))
        h[half] = _turned(h[half] ^ ((rest[half] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
        rest[half] >>= np.uint64(32)
        for left in range(3):
            some = np.flatnonzero((sizes & np.uint64(3)) > left)
            h[some] = _turned(h[some] ^ ((rest[some] & np.uint64(255)) * _P5), 11) * _P1
            rest[some] >>= np.uint64(8)
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        h ^= h >> np.uint64(32)
        long = np.flatnonzero(self.sizes >= 32)
        h[long] = np.fromiter(map(xxh64_intdigest, self.of(long)), np.uint64, len(long))
        return h

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the spans ``a[i]`` and ``b[i]`` hold the same bytes."""
        sizes = self.sizes[a]
        same = sizes == self.sizes[b]
        for at in range(0, 32, 8):
            more = np.flatnonzero(same & (sizes > at))
            differ = self._read8[self.starts[a[more]] + at] ^ self._read8[self.starts[b[more]] + at]
            beyond = 8 * np.maximum(at + 8 - sizes[more], 0)
            same[more] = differ << beyond.astype(np.uint64) == 0
        long = np.flatnonzero(same & (sizes > 32) & (a != b))
        same[long] = np.fromiter(map(eq, self.of(a[long]), self.of(b[long])), bool, len(long))
        return same


class GramTable:
    """The distinct n-grams of a batch in an open-addressed table.

    ``slot`` is the slot of every occurrence.  A slot holds the bucket of its n-gram
    and how often it occurs.  Keys are 64-bit hashes; equal keys are verified byte by byte.
    """

    def __init__(self, grams: Spans, n_buckets: int):
        keys = grams.hashes()
        size = 1 << (2 * len(keys)).bit_length()
        owner = np.full(size, -1)
        self.slot = (keys & np.uint64(size - 1)).astype(np.int64)
        unsettled = np.arange(len(keys))
        while len(unsettled):
            at = self.slot[unsettled]
            free = owner[at] < 0
            # where several n-grams claim a free slot, one gets it and the others move on
            owner[at[free]] = unsettled[free]
            holder = owner[at]
            same = keys[holder] == keys[unsettled]
            same[same] = grams.equal(holder[same], unsettled[same])
            unsettled = unsettled[~same]
            self.slot[unsettled] = (self.slot[unsettled] + 1) & (size - 1)
        self.count = np.bincount(self.slot, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        used = np.flatnonzero(owner >= 0)
        self.bucket[used] = np.fromiter(map(crc32, grams.of(owner[used])), np.int64, len(used)) % n_buckets


def _tables(texts: list[bytes | None], size: int, n_buckets: int) -> Iterator[tuple[GramTable, np.ndarray, np.ndarray]]:
    """Tables of the texts' n-grams, with the text of every occurrence, and of every word that starts one."""
    texts = [text or b"" for text in texts]
    data = _WORD_BYTES[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    in_word = data != _BLANK
    after_word = np.r_[False, in_word[:-1]]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), np.flatnonzero(in_word & ~after_word), side="right")
    # words of one text stand side by side, with one blank after each
    data = data[in_word | after_word]
    ends = np.flatnonzero(data == _BLANK)
    starts = np.r_[0, ends[:-1] + 1]
    joined = data.tobytes() + bytes(8)
    for first in range(0, len(ends), _BLOCK):
        words = np.arange(first, min(first + _BLOCK, len(ends)))
        runs = []
        for length in range(size):
            begins = words[words + length < len(ends)]
            runs.append((begins := begins[text[begins] == text[begins + length]], begins + length))
        begins, last = (np.concatenate(side) for side in zip(*runs))
        yield GramTable(Spans(joined, starts[begins], ends[last]), n_buckets), text[begins], text[words]


def bucket_counts(docs: DataFrame, size: int, n_buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            for table, _, _ in _tables(batch.column("text").to_pylist(), size, n_buckets):
                np.add.at(total, table.bucket, table.count)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    counted = (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")))
    counts = np.zeros(n_buckets, np.int64)
    for bucket, n in counted.collect():  # one row per bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more common it is in the target, smoothed and rounded down."""
    n = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + n, int(target.sum()) + n
    return np.array([floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, size: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_words", "n_features", "weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            n_words, n_features, total = np.zeros((3, batch.num_rows), np.int64)
            for table, text, words in _tables(batch.column("text").to_pylist(), size, len(gains)):
                n_words += np.bincount(words, minlength=batch.num_rows)
                n_features += np.bincount(text, minlength=batch.num_rows)
                np.add.at(total, text, gains[table.bucket][table.slot])
            weight = total // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (n_words, n_features, weight))], names)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Rank the candidates by score over many tasks and keep the ranks of the first ``percent`` %."""
    candidate = F.col("candidate")
    order = [candidate.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first(), F.col("row")]
    placed = written(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "ranked-documents")
    # the upper bits of a place are its partition, which are in order, and the lower ones the place in it
    partition, place = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(partition.alias("partition")).agg(F.count_if(candidate).alias("n"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("partition").alias("of"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    drawn = placed.where(candidate).count() * percent // 100
    rank = F.col("offset") + place + 1
    # one row per partition is broadcast
    return (placed.join(F.broadcast(offsets), partition == F.col("of"))
            .withColumn("rank", F.when(candidate & (rank <= drawn), rank)))


def resample(docs: DataFrame, target: DataFrame, size: int = 2, n_buckets: int = 10_000, percent: int = 25,
             min_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``: draw ``percent`` % of the documents that resemble ``target``.

    Features are runs of 1 to ``size`` words, repeats counted.  Documents with at
    least ``min_words`` words can be drawn; drawn ones have a ``rank`` from 1 on, by
    score and then by ``doc_id``.  The noise depends on ``seed`` and ``doc_id`` alone,
    so the same document gets the same score whatever the partitioning.

    One row per input row.  Texts without words, NULL ones included, have no
    features and weight 0.  A NULL ``doc_id`` draws its noise from the seed alone;
    repeated rows have equal scores and a rank each.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, size, n_buckets), bucket_counts(target, size, n_buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))
    scored = importance_weights(docs, gains, size).select(
        "doc_id", "n_features", "weight", score.alias("score"), (F.col("n_words") >= min_words).alias("candidate"),
        F.monotonically_increasing_id().alias("row"))
    return _ranked(written(scored, "scored-documents"), percent).select("doc_id", "n_features", "weight", "score", "rank")
