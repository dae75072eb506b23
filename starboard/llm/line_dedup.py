"""Drop lines that repeat across documents.

Lines are exploded with their positions, normalised and hashed; documents are
counted per hash; lines over the threshold go, except in the document with the
largest id that holds them.  Only hashes and positions are shuffled until the
last step, which joins each document with the positions it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starboard.llm.tables import written

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BLANKS = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Pure ASCII texts take the fast built-in path."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _UPPER.lower())))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted 0-based positions ``dropped``, in linear time.

    The one-element array binds both inputs to a lambda variable, so that they
    are evaluated once per row and not once per line.
    """
    def kept(row: Column) -> Column:
        last = F.size(row["dropped"])

        def run(i: Column) -> Column:
            start = F.when(i == 0, F.lit(0)).otherwise(F.get(row["dropped"], i - 1) + 1)
            end = F.when(i == last, F.size(row["lines"])).otherwise(F.get(row["dropped"], i))
            return F.slice(row["lines"], start + 1, end - start)

        return F.flatten(F.transform(F.sequence(F.lit(0), last), run))

    both = F.struct(lines.alias("lines"), dropped.alias("dropped"))
    return F.get(F.transform(F.array(both), kept), F.lit(0))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    r"""``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased.  Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents lose all their lines except in the document with the
    largest ``doc_id``.  Lines are the parts of the text between ``\n``.

    A NULL or empty text is one empty line; a NULL ``doc_id`` counts as one
    document, smaller than all others; rows that share a ``doc_id`` count as
    one document and each lose the same lines.  Other columns pass through;
    columns named like the two counts are replaced.
    """
    base = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row"),
                       F.col("text").isNull().alias("_null"))
    keyed = base.select(
        "doc_id", F.xxhash64("_text").alias("_digest"),
        F.posexplode(F.split(ascii_lower(F.col("_text")), "\n")).alias("_pos", "_line"))
    key = F.btrim("_line", F.lit(_BLANKS))
    lines = (keyed.where(F.length(key) >= min_chars)
             .select("doc_id", "_digest", "_pos", F.xxhash64(key).alias("_h1"),
                     F.xxhash64(F.lit(1), key).alias("_h2")))
    repeated = written(  # a table of its own, so that Spark can split the join at very common lines
        lines.select("_h1", "_h2", "doc_id").distinct()
        .groupBy("_h1", "_h2").agg(F.count("*").alias("_docs"), F.max("doc_id").alias("_keeper"))
        .where(F.col("_docs") >= min_docs).drop("_docs"), "repeated-lines")
    dropped = (lines.join(repeated, ["_h1", "_h2"])
               .where(~F.col("doc_id").eqNullSafe(F.col("_keeper")))
               .groupBy(F.col("doc_id").alias("_doc"), F.col("_digest").alias("_of"))
               .agg(F.array_sort(F.collect_set("_pos")).alias("_dropped")))
    joined = base.join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc"))
                       & (F.xxhash64("_text") == F.col("_of")), "left")
    count = F.size(F.split("_text", "\n")).cast("long")
    text = (F.when(F.col("_dropped").isNull(), F.col("_text"))
            .otherwise(F.array_join(_without(F.split("_text", "\n"), F.col("_dropped")), "\n")))
    columns = [F.when(~F.col("_null"), text).alias(c) if c == "text" else F.col("_row").getField(c).alias(c)
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*columns, count.alias("n_lines"),
                         F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
