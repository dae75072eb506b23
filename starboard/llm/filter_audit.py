"""Audit how document filters interact: what each one removes in every order they can run in.

A document that fails some of the filters survives a set of filters if it fails
none of that set.  Its fate under all sets at once is one word with a bit per
set, so five filters need 32 bits.  Counting how often each bit is set, per part
of the corpus and per label, answers every order without running any of them.
The bits are counted with carry-save adders, which take three words at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.config import ship_package

#: A survival word has one bit per set of filters.
_MAX_FILTERS = 5
_LABELS = ("every", "good", "toxic")


def prose_filters() -> dict[str, Column]:
    """What makes a document fail, by filter; conditions on its ``text`` and its ``words``."""
    n_words = F.size("words")
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": n_words < 50,
        "B": 100 * F.size(F.array_distinct("words")) < 65 * n_words,
        "C": 100 * capitals > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def survival_words(n_filters: int) -> np.ndarray:
    """The survival word of every set of failed filters: bit s is set if the sets s and failed are disjoint."""
    sets = np.arange(1 << n_filters)
    return ((sets[:, None] & sets == 0) << sets).sum(1).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    An adder turns three words of one weight into a word of that weight and a
    carry of twice the weight, for all bits at once, until two or fewer are left.
    """
    counts = np.zeros(32, np.int64)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * n:]])
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(0, dtype=np.int64)
        words = np.concatenate(carries)
        weight *= 2
    return counts


def _failures(docs: DataFrame, labels: DataFrame, part: str, filters: Mapping[str, Column]) -> DataFrame:
    """``part, good, toxic, failed``: one row per document; bit i of ``failed`` is the i-th filter, the last one copies."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    words = texts.withColumn("words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())]
    rows = words.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                        sum(bits, F.lit(0)).alias("failed"))
    # joined on text and id, so that the rows of a very common text spread over many tasks
    first = (texts.groupBy(F.unhex(F.sha2("text", 256)).alias("of")).agg(F.min("doc_id").alias("first_id"))
             .withColumn("is_first", F.lit(True)))
    rows = rows.join(first, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    judged = (labels.groupBy(F.col("doc_id").alias("labelled"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    copy = F.when(F.col("is_first"), 0).otherwise(1 << len(filters))
    return (rows.join(judged, F.col("doc_id") == F.col("labelled"), "left")
            .select("part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
                    (F.col("failed") + copy).cast("int").alias("failed")))


def subset_survivors(failures: DataFrame, n_filters: int) -> DataFrame:
    """``part, subset, every, good, toxic``: how many documents survive each set of filters."""
    ship_package(failures.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fates = survival_words(n_filters)
        for batch in batches:
            parts = pc.dictionary_encode(batch.column("part"))
            code = parts.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            words = fates[batch.column("failed").to_numpy()][order]
            chosen = [np.ones(len(words), bool), *(batch.column(c).to_numpy(zero_copy_only=False)[order] for c in _LABELS[1:])]
            edges = np.searchsorted(code[order], np.arange(len(parts.dictionary) + 1))
            spans = list(zip(edges, edges[1:]))
            columns = [pa.array([positional_counts(words[a:b][kept[a:b]])[:1 << n_filters].tolist() for a, b in spans],
                                pa.list_(pa.int64())) for kept in chosen]
            yield pa.RecordBatch.from_arrays([parts.dictionary, *columns], ["part", *_LABELS])

    counted = failures.mapInArrow(count, "part string, " + ", ".join(f"{c} array<long>" for c in _LABELS))
    return (counted.select("part", F.posexplode(F.arrays_zip(*_LABELS)).alias("subset", "n"))
            .groupBy("part", "subset").agg(*[F.sum(f"n.{c}").alias(c) for c in _LABELS]))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source",
                  filters: Mapping[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """What every filter does at every step of every order, per part of the corpus.

    ``filters`` maps letters to the condition on which a document fails, over its
    ``text`` and its ``words``; one more filter, ``copies``, fails documents whose
    text a smaller ``doc_id`` has.  ``part`` is the column that divides the corpus.
    Per part, ``filter_order`` and ``step`` there are document counts:

    * ``kept`` after this step and ``removed`` by it;
    * ``redundant``: failing this filter but removed before it;
    * ``unique_fails``: failing this filter and no other;
    * ``good_lost`` and ``toxic_lost``: removed here and labelled ``quality`` = 1 or ``toxic`` = 1;
    * ``shapley``: removed by this filter, summed over all orders.

    A NULL text is empty, a NULL part the empty string.  A NULL ``doc_id`` is larger
    than all others and has no labels; rows that share the smallest ``doc_id`` of a
    text all pass as its original.  If a document has several labels, one is enough.
    An empty table gives no rows.
    """
    filters = prose_filters() if filters is None else filters
    names = [*filters, copies]
    if len(names) > _MAX_FILTERS:
        raise ValueError(f"at most {_MAX_FILTERS} filters, got {len(names)}")
    bit = {name: 1 << i for i, name in enumerate(names)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "bit": bit[name], "before": sum(bit[n] for n in order[:i])}
             for order in permutations(names) for i, name in enumerate(order)]

    survivors = subset_survivors(_failures(docs, labels, part, filters), len(names))
    # one row per part, with an entry per set of filters
    by_part = survivors.groupBy("part").agg(F.map_from_entries(F.collect_list(
        F.struct("subset", F.struct(*_LABELS)))).alias("of"))
    listed = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    rows = by_part.select("part", "of", F.inline(listed))
    before, after = F.col("of")[F.col("before")], F.col("of")[F.col("before") + F.col("bit")]
    everything = F.lit((1 << len(names)) - 1)
    failing = F.col("of")[F.lit(0)]["every"] - F.col("of")[F.col("bit")]["every"]
    counts = rows.select(
        "part", "filter_order", "step", "bit", after["every"].alias("kept"),
        (before["every"] - after["every"]).alias("removed"),
        (failing - before["every"] + after["every"]).alias("redundant"),
        (F.col("of")[everything - F.col("bit")]["every"] - F.col("of")[everything]["every"]).alias("unique_fails"),
        (before["good"] - after["good"]).alias("good_lost"), (before["toxic"] - after["toxic"]).alias("toxic_lost"))
    shapley = F.sum("removed").over(Window.partitionBy("part", "bit"))
    return counts.withColumn("shapley", shapley).drop("bit")
