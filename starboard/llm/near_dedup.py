"""Find near-duplicate documents by min-max hashing and confirm them on full sets.

A document is the set of its word shingles.  Under each hash function both the
smallest and the largest value are kept, so a signature needs half as many
evaluations as with minima alone.  Documents that agree on a whole band of the
signature share a bucket.  Equal sets are merged first and buckets with the same
members are kept once; what remains is compared on the full shingle sets, inside
the bucket, and only the links that join something new are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.config import ship_package
from starboard.llm.hashing import SpanHashes, Words, mixed, slices
from starboard.llm.tables import written
from starboard.operators.components import connected_components

#: 50 bands of 7 values: a pair at similarity 0.8 shares no band with probability 8e-6.
BANDS, ROWS = 50, 7

#: Documents compared in one task; larger buckets are split.
_MAX_GROUP = 4_000

_FACTORS = np.random.default_rng(11).integers(0, 2**32, (BANDS * ROWS + 1) // 2, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: list[bytes], size: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, and the edges between the texts.

    A-Z is lower-cased; a text with fewer than ``size`` words has one shingle,
    all its words; a text without words has none.
    """
    words = Words(texts, lower=True)
    first, hashes = words.windows(size)
    text = words.text[first]
    counts = np.bincount(words.text, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        begins = np.searchsorted(words.text, short)
        hashes = np.r_[hashes, SpanHashes(words.hashes).of(begins, begins + counts[short])]
        text = np.r_[text, short]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def min_max_bands(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` band hashes per non-empty set between the edges."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = edges[:-1][np.diff(edges) > 0]
    signature = np.empty((len(starts), 2 * len(_FACTORS)), np.uint64)
    for i, factor in enumerate(_FACTORS):
        hashed = values * factor
        signature[:, 2 * i] = np.minimum.reduceat(hashed, starts)
        signature[:, 2 * i + 1] = np.maximum.reduceat(hashed, starts)
    bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(starts), BANDS))
    for row in range(ROWS):
        bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + signature[:, :BANDS * ROWS][:, row::ROWS])
    return bands


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, digest, n_shingles, node, bands``; ``node`` is a fingerprint of the whole set."""
    names = ["doc_id", "digest", "n_shingles", "node", "bands"]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, edges = shingle_sets(part.column("text").to_pylist(), size)
                counts = np.diff(edges)
                filled = counts > 0
                node = np.zeros(part.num_rows, np.uint64)
                order = SpanHashes(shingles)
                node[filled] = order.of(edges[:-1][filled], edges[1:][filled])
                bands = min_max_bands(shingles, edges)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("digest"), pa.array(counts.astype(np.int64)),
                    pa.array(node.view(np.int64), mask=~filled),
                    pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(filled * BANDS)].astype(np.int32)),
                                             pa.array(bands.view(np.int64).ravel()))], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (_texts(docs).mapInArrow(
        signed, f"doc_id {id_type}, digest long, n_shingles long, node long, bands array<long>"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("digest"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def links_in_group(shingles: np.ndarray, edges: np.ndarray, probes: np.ndarray,
                   percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is similar in a group of sets.

    Each of ``probes`` is compared with all sets at once.  If all sets are
    probes, those already linked to the first one are skipped: they have nothing
    new to tell each other, and the rest is compared with them anyway.
    """
    sizes = np.diff(edges)
    _, ids = np.unique(shingles, return_inverse=True)
    marked = np.zeros(len(shingles) + 1, bool)
    group = np.arange(len(sizes))
    links = []
    for i in probes.tolist():
        if i and len(probes) == len(sizes) and group[i] == group[0]:
            continue
        own = ids[edges[i]:edges[i + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[ids], edges[:-1], dtype=np.int64)
        marked[own] = False
        similar = 100 * common >= percent * (sizes + sizes[i] - common)
        for other in np.unique(group[similar & (group != group[i])]).tolist():
            links.append((i, int(np.flatnonzero(similar & (group == other))[0])))
            group[group == other] = group[i]
    return links


def _links(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: confirmed links inside each group of ``key, block, node, probe, text``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: list[int] = []
        probes: list[bool] = []
        texts: list[bytes] = []
        current = None

        def found() -> list[tuple[int, int]]:
            if len(nodes) < 2:
                return []
            shingles, edges = shingle_sets(texts, size)
            return [(nodes[i], nodes[j]) for i, j in
                    links_in_group(shingles, edges, np.flatnonzero(probes), percent)]

        def batch_of(links: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

        for part in (part for batch in batches for part in slices(batch, "text")):
            out = []
            for row in zip(*[c.to_pylist() for c in part.columns]):
                if row[:2] != current:
                    out += found()
                    current, nodes, probes, texts = row[:2], [], [], []
                nodes.append(row[2])
                probes.append(row[3])
                texts.append(row[4])
            yield batch_of(out)
        yield batch_of(found())

    return (rows.select("key", "block", "node", "probe", "text").repartition("key", "block")
            .sortWithinPartitions("key", "block", F.desc("probe"), "node").mapInArrow(scan, "a long, b long"))


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, digest, n_shingles, node, component, component_id``: one row per input row.

    ``component`` tells groups apart, also those with the same smallest ``doc_id``.
    """
    ship_package(docs.sparkSession)
    signed = written(_signed(docs, size), "signatures")
    nodes = (signed.where("node is not null").groupBy("node")
             .agg(F.min(F.struct("doc_id", "digest")).alias("one"), F.min("doc_id").alias("first_id"),
                  F.first("bands").alias("bands")))
    banded = nodes.select("node", F.explode("bands").alias("key"))
    buckets = (banded.groupBy("key")
               .agg(F.count("*").alias("n"), F.bit_xor("node").alias("x"), F.min("node").alias("low"),
                    F.max("node").alias("high"))
               .where("n > 1").groupBy("n", "x", "low", "high").agg(F.min("key").alias("key"))
               .select("key", "n", "low"))
    members = written(banded.join(buckets, "key"), "bucket-members")
    chosen = (nodes.select("node", "one.*").join(members.select("node").distinct(), "node")
              .select("node", F.col("doc_id").alias("of_id"), F.col("digest").alias("of")))
    texts = written(_texts(docs).join(chosen, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of")))
                    .groupBy("node").agg(F.first("text").alias("text")), "bucket-texts")
    # a bucket too large for a task is cut into blocks that all hold its lowest node
    n_blocks = F.ceil(F.col("n") / _MAX_GROUP)
    own_block = F.pmod(F.xxhash64("node"), n_blocks)
    all_blocks = F.sequence(F.lit(0).cast("long"), n_blocks - 1)
    rows = members.select("key", "node", F.explode(
        F.when(F.col("node") == F.col("low"), all_blocks).otherwise(F.array(own_block))).alias("block"))
    links = written(_links(rows.withColumn("probe", F.lit(True)).join(texts, "node"), size, percent),
                    "confirmed-links")
    components = connected_components(links)
    large = members.where(F.col("n") > _MAX_GROUP)
    if not large.isEmpty():
        # what is not linked to the lowest node by now is compared with every block
        named = large.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        main = named.where("node = low").select("key", F.col("component").alias("main"))
        rest = named.join(main, "key").where("component != main")
        parts = rest.groupBy("key").agg(F.ceil(F.count("*") / _MAX_GROUP).alias("parts"))
        part, all_parts = F.pmod(F.xxhash64("node"), F.col("parts")), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
        probes = (rest.join(parts, "key")
                  .select("key", "node", "parts", part.alias("part"), F.explode(all_blocks).alias("of"))
                  .withColumn("probe", F.lit(True)))
        others = (large.join(parts, "key")
                  .select("key", "node", "parts", own_block.alias("of"), F.explode(all_parts).alias("part"))
                  .withColumn("probe", F.lit(False)))
        rows = probes.unionByName(others).withColumn("block", F.col("of") * F.col("parts") + F.col("part"))
        components = connected_components(links.unionByName(_links(rows.join(texts, "node"), size, percent)))
    labels = nodes.select("node", "first_id").join(components, "node", "left")
    labels = labels.withColumn("component", F.coalesce("component", "node"))
    lowest = labels.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labels.join(lowest, "component").select("node", "component", "component_id")
    return signed.select("doc_id", "digest", "n_shingles", "node").join(named, "node", "left")


def find_near_duplicates(docs: DataFrame, size: int = 2, percent: int = 80) -> DataFrame:
    """``doc_id, digest, n_shingles, component_id, kept``: one row per input row.

    Documents are linked if their sets of ``size``-word shingles share at least
    ``percent`` % of their union.  ``component_id`` is the smallest ``doc_id``
    that can be reached over links; that document is ``kept``.  Documents
    without words are linked with nothing.  ``digest`` is the built-in hash of
    the text; a NULL ``doc_id`` never names a component of several documents
    unless all their ids are NULL.
    """
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (_grouped(docs, size, percent)
            .select("doc_id", "digest", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, size: int = 2, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all its columns.

    It has the group's smallest ``doc_id``.  Of rows with the same ``doc_id`` and
    text one stays, also if the text has no words.
    """
    row = F.struct("doc_id", "digest")
    alone = F.when(F.col("component").isNull(), row)
    kept = (_grouped(docs, size, percent).groupBy("component", alone.alias("alone"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), row.alias("row"))).alias("first"))
            .select(F.col("first.row").alias("_row")))
    # repeated rows are reduced before the join, so that they don't meet in one task
    # all columns in one, so that none clashes with the key
    rows = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("_row"))
    return rows.dropDuplicates(["_row"]).join(kept, "_row", "left_semi").select("doc.*")
