"""Cut a corpus into shards below a byte limit by extendible hashing.

Every row has a 64-bit hash.  A shard is a prefix of hash bits; the directory
starts with the empty prefix, and only prefixes over the limit take another
bit.  The sizes of all prefixes come from one histogram of the hashes, so the
corpus is not read again for every bit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CELLS_PER_SHARD_BITS = 6
_STEP_BITS = 8
_MAX_BITS = 62


def _prefix(hash_: Column, bits: Column | int) -> Column:
    """The first ``bits`` bits of a 62-bit hash as a number."""
    return F.call_function("shiftrightunsigned", hash_, (F.lit(_MAX_BITS) - F.lit(bits)).cast("int"))


def hashed_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, hash``: one row per document row.

    Repeated rows are numbered, so that each has a hash of its own and even a
    corpus of equal rows can be cut.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        F.xxhash64(text).alias("_digest"))
            .groupBy("doc_id", "n_bytes", "_digest").agg(F.count("*").alias("_copies"))
            .select("doc_id", "n_bytes", "_digest",
                    F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
            .select("doc_id", "n_bytes",
                    F.call_function("shiftrightunsigned", F.xxhash64("doc_id", "_digest", "_copy"),
                                    F.lit(64 - _MAX_BITS)).alias("hash")))


def _leaves(cells: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """For each ``bits``-bit cell, the shortest prefix within the limit (``depth``; NULL if none)."""
    sized = (cells.select("cell", "n_bytes", "n_rows",
                          F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
             .groupBy("depth", F.expr(f"shiftrightunsigned(cell, {bits} - depth)").alias("prefix"))
             .agg(F.sum("n_bytes").alias("total"), F.sum("n_rows").alias("rows"))
             .where((F.col("total") <= max_bytes) | (F.col("rows") == 1)))
    reached = cells.select(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    depths = (reached.join(sized, ["depth", "prefix"]).groupBy("cell")
              .agg(F.min("depth").alias("depth")))
    return cells.select("cell").join(depths, "cell", "left")


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """``doc_id, n_bytes, shard, depth``: one row per document row.

    ``shard`` is the bit string of the hash prefix (empty while everything fits
    one shard) and ``depth`` its length.  The UTF-8 texts of a shard have at
    most ``max_bytes`` bytes together, unless a single row is larger: it gets a
    shard of its own.  A NULL text has no bytes; a NULL ``doc_id`` is an id like
    any other; an empty table gives no rows.
    """
    rows = hashed_rows(docs)
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(_MAX_BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + _CELLS_PER_SHARD_BITS)
    while True:
        cells = (rows.groupBy(_prefix(F.col("hash"), bits).alias("cell"))
                 .agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")))
        over = (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
        if bits == _MAX_BITS or cells.where(over).isEmpty():
            break
        bits = min(_MAX_BITS, bits + _STEP_BITS)
    leaves = _leaves(cells, bits, max_bytes)
    depth = F.coalesce("depth", F.lit(bits))
    shard = F.when(depth == 0, F.lit("")).otherwise(
        F.lpad(F.bin(_prefix(F.col("hash"), depth)), depth, F.lit("0")))
    return (rows.withColumn("cell", _prefix(F.col("hash"), bits)).join(leaves, "cell")
            .select("doc_id", "n_bytes", shard.alias("shard"), depth.alias("depth")))
