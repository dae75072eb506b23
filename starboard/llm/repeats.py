"""Find and remove long byte strings that repeat anywhere in a corpus.

Two equal strings of ``min_bytes`` bytes hold the same anchor: the position with
the smallest hash of ``anchor_bytes`` bytes.  So the corpus is cut into runs of
strings that share an anchor, and

1. anchors whose bytes occur once are dropped: nothing there repeats;
2. equal runs become one, with their number;
3. the different runs around an anchor go into a suffix array.  A stack scan of
   the longest common prefixes gives the tree of common-prefix intervals.  The
   occurrences of an interval are sorted by what stands before them; where these
   left extensions part, one maximal repeat ends and the next begins.  A run that
   occurs several times is a leaf of the tree and repeats as a whole;
4. what repeats in a run does so in all runs equal to it.

Where an anchor has very many different surroundings, its runs are cut again with
longer anchors, so that no suffix array outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starboard.config import ship_package
from starboard.llm.hashing import SpanHashes, slices
from starboard.llm.tables import written

#: Anchor lengths as shares of the string length; the last makes every string its own anchor.
_ANCHOR_SHARES = (0.32, 0.8, 1.0)

#: Pieces in one suffix array; larger groups are cut again.
_MAX_GROUP = 8_000

_SLICE_BYTES = 128 << 10
_HIGH_BITS = np.uint64(0xFFFFFFFF00000000)
_LOW_BITS = np.uint64(0xFFFFFFFF)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    blocks = np.full(-(-len(x) // width) * width, np.uint64(2**64 - 1))
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:len(x) - width + 1], ahead[width - 1:len(x)])


def anchored_runs(texts: list[bytes], min_bytes: int, anchor_bytes: int) -> dict[str, np.ndarray]:
    """Cut texts into runs of ``min_bytes``-strings with the same anchor.

    Per run: ``text`` (its index), ``start`` and ``size`` of the bytes it covers,
    ``anchor`` (its position in the run), ``near`` (hash of the anchor's bytes)
    and ``whole`` (hash of all the run's bytes).
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < min_bytes:
        return {c: np.empty(0, np.int64) for c in ("text", "start", "size", "anchor", "near", "whole")}
    hashes = SpanHashes.of_bytes(data)
    grams = hashes.windows(anchor_bytes)
    keys = (grams & _HIGH_BITS) | np.arange(len(grams), dtype=np.uint64)
    anchors = (_sliding_min(keys, min_bytes - anchor_bytes + 1) & _LOW_BITS).astype(np.int64)
    # a string must end before its text does
    text = np.searchsorted(ends, np.arange(len(anchors)), side="right")
    inside = np.arange(len(anchors)) + min_bytes <= ends[text]
    change = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.r_[0, np.flatnonzero(change) + 1]
    last = np.r_[first[1:], len(anchors)] - 1
    first, last = first[inside[first]], last[inside[first]]
    size = last - first + min_bytes
    begins = ends - [len(t) for t in texts]
    return {"text": text[first], "start": first - begins[text[first]], "size": size,
            "anchor": anchors[first] - first, "near": grams[anchors[first]].view(np.int64),
            "whole": hashes.of(first, first + size).view(np.int64)}


def _runs(pieces: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """The anchored runs of ``piece`` columns, with positions in the document (``at`` is the piece's)."""
    names = ["near", "whole", "doc_id", "digest", "at", "start", "size", "anchor"]
    id_type = pieces.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "piece", _SLICE_BYTES):
                runs = anchored_runs(part.column("piece").to_pylist(), min_bytes, anchor_bytes)
                rows = part.select(["doc_id", "digest", "at"]).take(pa.array(runs["text"]))
                at = rows.column("at").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs["near"]), pa.array(runs["whole"]), rows.column("doc_id"),
                     rows.column("digest"), rows.column("at"), pa.array((runs["start"] + at).astype(np.int64)),
                     pa.array(runs["size"].astype(np.int32)), pa.array(runs["anchor"].astype(np.int32))], names)

    return pieces.select("doc_id", "digest", "at", "piece").mapInArrow(
        cut, f"near long, whole long, doc_id {id_type}, digest int, at long, start long, size int, anchor int")


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by bisection."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        mid = (low + high) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid
    return low


def prefix_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(depth, first, last)`` of every common-prefix interval of a suffix array, children first.

    ``lcp[i]`` is the longest common prefix of suffixes i-1 and i (``lcp[0]`` is unused).
    """
    stack = [(0, 0)]
    for i in range(1, len(lcp) + 1):
        depth = lcp[i] if i < len(lcp) else 0
        first = i - 1
        while stack[-1][0] > depth:
            top, first = stack.pop()
            yield top, first, i - 1
        if stack[-1][0] < depth:
            stack.append((depth, first))


def maximal_repeats(before: list[bytes], after: list[bytes], min_bytes: int,
                    copies: Sequence[int] = ()) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Repeats of at least ``min_bytes`` bytes around a common anchor.

    ``after[i]`` is the text from the anchor on, ``before[i]`` the text before it,
    reversed; ``copies[i]`` is how often both occur together.  Yields how far a
    repeat reaches to the right and its occurrences as ``(i, how far i agrees with
    another occurrence to the left)``.
    """
    for i, n in enumerate(copies):  # the leaves
        if n > 1 and len(before[i]) + len(after[i]) >= min_bytes:
            yield len(after[i]), [(i, len(before[i]))]
    order = sorted(range(len(after)), key=after.__getitem__)
    lcp = [0] + [_common(after[a], after[b]) for a, b in zip(order, order[1:])]
    left_rank = {x: r for r, x in enumerate(sorted(order, key=before.__getitem__))}
    longest_left = max(map(len, before))
    for depth, first, last in prefix_intervals(lcp):
        if depth + longest_left < min_bytes:
            continue
        members = sorted(order[first:last + 1], key=left_rank.__getitem__)
        left = [0, *(_common(before[a], before[b]) for a, b in zip(members, members[1:])), 0]
        # occurrences that agree far enough to the left stand side by side
        group: list[tuple[int, int]] = []
        for k, x in enumerate(members):
            if depth + left[k] < min_bytes and group:
                yield depth, group
                group = []
            if depth + max(left[k], left[k + 1]) >= min_bytes:
                group.append((x, max(left[k], left[k + 1])))
        if group:
            yield depth, group


def _repeats_in_groups(contents: DataFrame, min_bytes: int) -> DataFrame:
    """``near, whole, offset, length``: what repeats in the different runs of each ``tree``.

    Runs that are alone in their tree come without their bytes (``piece``).
    """
    names = ["near", "whole", "offset", "length"]

    def found(rows: list[tuple]) -> Iterator[tuple]:
        pieces = [piece or bytes(size) for *_, size, piece in rows]
        before = [piece[:row[4]][::-1] for piece, row in zip(pieces, rows)]
        after = [piece[row[4]:] for piece, row in zip(pieces, rows)]
        for right, group in maximal_repeats(before, after, min_bytes, [row[3] for row in rows]):
            for i, left in group:
                _, near, whole, _, anchor, *_ = rows[i]
                yield near, whole, anchor - left, right + left

    def batch_of(spans: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*spans)] if spans else
                                          [pa.array([], pa.int64())] * len(names), names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and group[0][0] != row[0]:
                    out += found(group)
                    group = []
                group.append(row)
            yield batch_of(out)
        if group:
            yield batch_of(list(found(group)))

    return (contents.select("tree", "near", "whole", "copies", "anchor", "size", "piece").repartition("tree")
            .sortWithinPartitions("tree").mapInArrow(scan, ", ".join(f"{c} long" for c in names)))


def _distinct_rows(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` without repeated rows, and the rows that were repeated as ``doc_id, digest, start, size``."""
    rows = written(texts.groupBy("doc_id", "digest").agg(F.count("*").alias("n"), F.first(F.octet_length("piece")).alias("size"))
                   .where("n > 1"), "repeated-rows")
    if not rows.isEmpty():
        of = rows.select(F.col("doc_id").alias("of_id"), F.col("digest").alias("of"))
        same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of"))
        texts = written(texts.join(of, same, "left_anti").unionByName(
            texts.join(of, same, "left_semi").dropDuplicates(["doc_id", "digest"])), "distinct-rows")
    return texts, rows.select("doc_id", "digest", F.lit(0).cast("long").alias("start"), "size")


def repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """``doc_id, digest, start, size``: byte spans that cover every repeated string of ``min_bytes`` bytes.

    A string repeats if it starts anywhere else in the corpus, in the same text
    too.  Spans may overlap; each belongs to the rows with this ``doc_id`` and
    this ``digest`` (the built-in hash of the text).  NULL and short texts have none.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.hash("text").alias("digest"), F.col("text").cast("binary").alias("piece"))
    texts = texts.where(F.octet_length("piece") >= min_bytes)
    texts, found = _distinct_rows(texts)
    source = texts.withColumn("at", F.lit(0).cast("long"))
    span = ["doc_id", "digest", "start", "size"]
    for share in _ANCHOR_SHARES:
        runs = written(_runs(source, min_bytes, round(share * min_bytes)), "runs")
        # small tables of their own let Spark split the joins at very common strings
        kinds = written(
            runs.groupBy("near").agg(F.count("*").alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b"))
            .where("n > 1").select("near", (F.col("a") != F.col("b")).alias("mixed")), "repeated-anchors")
        repeated = written(runs.join(kinds, "near"), "repeated-runs")
        contents = written(repeated.groupBy("near", "whole", "mixed").agg(
            F.count("*").alias("copies"), F.min(F.struct(*span, "at", "anchor")).alias("one"))
            .select("near", "whole", "mixed", "copies", "one.*"), "run-contents")
        ones = contents.where("mixed").withColumnsRenamed({"doc_id": "of_id", "digest": "of", "at": "from"})
        pieces = written(
            source.join(ones, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of"))
                        & (F.col("at") == F.col("from")))
            .select("near", "whole", "copies", *span, "anchor", F.substring(
                "piece", (F.col("start") - F.col("at")).cast("int") + 1, F.col("size")).alias("piece")), "pieces")
        crowded = contents.groupBy("near").count().where(F.col("count") > _MAX_GROUP).select("near")
        alone = contents.where("not mixed").unionByName(contents.where("copies > 1").join(crowded, "near", "left_semi").select(
            *contents.columns)).withColumns({"piece": F.lit(None).cast("binary"), "tree": F.xxhash64("near", "whole")})
        inside = _repeats_in_groups(pieces.join(crowded, "near", "left_anti").withColumn("tree", F.col("near"))
                                    .unionByName(alone.select("near", *pieces.columns[1:], "tree")), min_bytes)
        found = found.unionByName(repeated.join(inside, ["near", "whole"]).select(
            "doc_id", "digest", (F.col("start") + F.col("offset")).alias("start"), F.col("length").cast("int").alias("size")))
        if crowded.isEmpty():
            break
        source = pieces.join(crowded, "near", "left_semi").select("doc_id", "digest", F.col("start").alias("at"), "piece")
    return found


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of spans as separate spans in order; touching ones are joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.r_[True, starts[1:] > ends[:-1]]
    return list(zip(starts[first].tolist(), ends[np.r_[first[1:], True]].tolist()))


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: texts without their repeated strings.

    Every byte covered by a string of ``min_bytes`` UTF-8 bytes that also starts
    elsewhere in the corpus goes, the first occurrence included.  ``kept`` is
    binary, because a cut may fall inside a character; ``n_spans`` counts the
    maximal removed runs.  One row per input row; a NULL text is empty.
    """
    spans = (repeated_spans(docs, min_bytes).groupBy(F.col("doc_id").alias("of_id"), F.col("digest").alias("of"))
             .agg(F.collect_list("start").alias("starts"), F.collect_list(F.col("start") + F.col("size")).alias("ends")))
    texts = docs.select("doc_id", F.hash("text").alias("digest"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("piece"))
    joined = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of")), "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "piece")):
            lists = [batch.column(c) for c in ("starts", "ends")]
            starts, ends = (x.flatten().to_numpy() for x in lists)
            sizes = lists[0].value_lengths().fill_null(0).to_numpy()
            last = np.cumsum(sizes)
            kept, counts = [], []
            for text, a, b in zip(batch.column("piece").to_pylist(), last - sizes, last):
                gone = _merged(starts[a:b], ends[a:b]) if b > a else []
                edges = [0, *(x for span in gone for x in span), len(text)]
                kept.append(b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2])))
                counts.append((len(text), len(text) - len(kept[-1]), len(gone)))
            columns = zip(*counts) if counts else [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in columns]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return joined.select("doc_id", "piece", "starts", "ends").mapInArrow(
        cut, f"doc_id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long")
