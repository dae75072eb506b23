"""Find documents that hold benchmark questions, re-parameterised ones included.

Numbers, units and names become typed placeholders, so that "Anna buys 3 kg"
and "Otto buys 7 kg" share a template.  Windows of template words are joined by
their hash.  A question counts as found if most of its windows or a long run of
its words occur in the document and its slots were filled consistently: each
number or name of the question stands for one value in the document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starboard.config import ship_package
from starboard.llm.hashing import SpanHashes, Words, mixed, slices
from starboard.llm.tables import written

#: Words that name a unit when they follow a number.
UNITS = ("%", "percent", "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "mile", "miles",
         "mg", "g", "kg", "gram", "grams", "pound", "pounds", "ounces", "tons", "ml", "l", "liter", "liters",
         "litres", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
         "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "degrees",
         "meters", "metres", "kilometers", "kilograms", "usd", "eur")

#: Words that are never names, though they are capitalised where a question starts within a sentence.
QUESTION_WORDS = ("what", "who", "whom", "whose", "which", "when", "where", "why", "how")

#: Benchmarks with more rows of template windows than this are joined by a shuffle instead of being sent to all tasks.
MAX_SENT_WINDOWS = 2_000_000

_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_UPPER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:"))
_LOWER = np.where(_UPPER, np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_NUMBER, _UNIT, _NAME = mixed(np.arange(1, 4, dtype=np.uint64))


def _values_of(words: tuple[str, ...]) -> np.ndarray:
    return Words([" ".join(words).encode()]).hashes | np.uint64(1)


def template_words(texts: list[bytes], first_names: bool = False) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts, their template codes, and the values of their slots (0: no slot).

    Words lose ASCII punctuation at their ends and upper case.  A number starts
    with a digit; a unit follows a number; a name is capitalised without
    starting a sentence or line; with ``first_names`` also where it starts a text.
    """
    words = Words(texts)
    data, starts, ends = words.data, words.starts.copy(), words.ends.copy()
    for _ in range(4):
        starts += _PUNCTUATION[data[starts]] & (ends - starts > 1)
        ends -= _PUNCTUATION[data[ends - 1]] & (ends - starts > 1)
    values = SpanHashes.of_bytes(_LOWER[data]).of(starts, ends) | np.uint64(1)
    number = _DIGIT[data[starts]]
    after = lambda mask: np.r_[False, mask[:-1] & (words.text[1:] == words.text[:-1])] if len(mask) else mask
    unit = after(number) & np.isin(values, _values_of(UNITS))
    lines = np.cumsum(data == 10)[words.starts]
    same_line = np.r_[False, lines[1:] == lines[:-1]] if len(lines) else lines.astype(bool)
    capital = _UPPER[data[starts]] | (data[starts] == 0xC3) & (data[np.minimum(starts + 1, len(data) - 1)] < 0x9F)
    inside = after(~_SENTENCE_END[data[words.ends - 1]]) & same_line
    if first_names:
        inside |= np.r_[True, words.text[1:] != words.text[:-1]][:len(inside)]
    name = capital & inside & ~np.isin(values, _values_of(QUESTION_WORDS))
    codes = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], values)
    return words, codes, np.where(number | unit | name, values, np.uint64(0))


def _windows(rows: DataFrame, key: str, sizes: Sequence[int], only: np.ndarray | None = None,
             first_names: bool = False) -> DataFrame:
    """``key, digest, n_words, at, window, slots``: the template windows of each text; ``only`` those hashes if given.

    ``sizes`` are the windows' lengths in words; ``n_words`` is the text's.  Windows
    of placeholders alone would match any number or name, so they keep their values.
    """
    names = [key, "digest", "n_words", "at", "window", "slots"]
    key_type = rows.schema[key].dataType.simpleString()

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, codes, values = template_words(part.column("text").to_pylist(), first_names)
                spans, literal = SpanHashes(codes), SpanHashes(values)
                plain = np.r_[0, np.cumsum(values == 0)]
                edges = np.searchsorted(words.text, np.arange(part.num_rows + 1))
                for size in sizes:
                    hashes = spans.windows(size)
                    no_word = np.flatnonzero(plain[size:][:len(hashes)] == plain[:len(hashes)])
                    hashes[no_word] = literal.of(no_word, no_word + size)
                    wanted = words.text[:len(hashes)] == words.text[size - 1:size - 1 + len(hashes)]
                    if only is not None and len(only):
                        wanted &= only[np.minimum(np.searchsorted(only, hashes), len(only) - 1)] == hashes
                    at = np.flatnonzero(wanted)
                    slots = values[at[:, None] + np.arange(size)].view(np.int64)
                    text = words.text[at]
                    own = part.select([key, "digest"]).take(pa.array(text))
                    yield pa.RecordBatch.from_arrays(
                        [*own.columns, pa.array(np.diff(edges)[text]), pa.array(at - edges[text]),
                         pa.array(hashes[at].view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * size),
                                                  pa.array(slots.ravel()))], names)

    return (rows.where("text is not null")
            .select(key, F.xxhash64("text").alias("digest"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(found, f"{key} {key_type}, digest long, n_words long, at long, window long, slots array<long>"))


def find_questions(docs: DataFrame, benchmark: DataFrame, size: int = 5, min_share: float = 0.8,
                   min_run: int = 13) -> DataFrame:
    """``doc_id, digest, item_id, n_words, share, exact``: benchmark items found in documents, whole or in part.

    ``share`` of the item's distinct windows of ``size`` template words occur in
    the document.  An item is found if that is at least ``min_share``, or if
    ``min_run`` (more than ``size``) of its words stand there in a row, however
    long the item is.  Of the places where the windows have slots, at least
    ``min_share`` must fit one value per value of the item, unless the run is a
    literal copy.  In a run with other values at least half of the words are the
    item's own, so that a list of numbers is not found in every other list.  The same
    holds for items of fewer than ``size`` words, which are one window.  An item's
    first word may be a name or a plain word in the document.
    ``n_words`` is the item's length: items of a word or two are found in many
    documents that have nothing to do with them.  ``exact`` says that all slots hold the item's own values.  ``digest`` is the
    built-in hash of the text and tells rows with the same ``doc_id`` apart.
    NULL texts and items without words match nothing.
    """
    ship_package(docs.sparkSession)
    questions, lengths = benchmark.select("item_id", "text"), (*range(1, size + 1), min_run)
    windows = (_windows(questions, "item_id", lengths).withColumn("named", F.lit(False))
               .unionByName(_windows(questions, "item_id", lengths, first_names=True)
                            .where("at = 0").withColumn("named", F.lit(True))))
    # a run may have the same template twice with values that repeat differently
    run = F.size("slots") > size
    items = written(windows.where(run | (F.size("slots") == F.least("n_words", F.lit(size))))
                    .groupBy("item_id", F.col("digest").alias("item_digest"), "window", "named",
                             F.when(run, F.col("slots")).alias("run_slots"))
                    .agg(F.min(F.struct("at", "slots")).alias("first"), F.first("n_words").alias("item_words"))
                    .select("item_id", "item_digest", "item_words", "window", F.col("first.at").alias("place"),
                            F.col("first.slots").alias("item_slots")), "benchmark-windows")
    sizes = (items.where(F.size("item_slots") <= size).groupBy("item_id", "item_digest")
             .agg(F.countDistinct("place").alias("n_windows"), F.first("item_words").alias("n_words")))
    only = None
    if items.count() <= MAX_SENT_WINDOWS:
        only = np.sort(np.array([r[0] for r in items.select("window").distinct().collect()], np.int64).view(np.uint64))
        items, sizes = F.broadcast(items), F.broadcast(sizes)
    lengths = [r[0] for r in items.select(F.size("item_slots")).distinct().collect()]
    item = ["doc_id", "digest", "item_id", "item_digest"]
    pairs = F.arrays_zip("item_slots", "slots")
    n_own = F.size(F.filter(pairs, lambda p: p["item_slots"] == p["slots"]))
    # one value of the document for each value of the item, and enough words that are the same
    fits = ((F.size(F.array_distinct(pairs)) == F.size(F.array_distinct("item_slots")))
            & (2 * n_own >= F.size("slots")))
    no_slot = F.array(F.struct(F.lit(0).cast("long").alias("item_slots"), F.lit(0).cast("long").alias("slots")))
    hits = (_windows(docs.select("doc_id", "text"), "doc_id", lengths, only).join(items.drop("item_words"), "window")
            .where((F.size("slots") == size) | fits)
            .select(*item, F.when(~run, F.col("place")).alias("place"), run.alias("run"),
                    (run & (n_own == F.size("slots"))).alias("copied"),
                    F.explode(F.when(run, no_slot).otherwise(pairs)).alias("slot"))
            .groupBy(*item, F.col("slot.item_slots").alias("value"), F.col("slot.slots").alias("filled"))
            .agg(F.collect_set("place").alias("places"), F.max("run").alias("run"), F.max("copied").alias("copied")))
    # each value of the item keeps the filling that most of its windows agree on
    values = (hits.groupBy(*item, "value")
              .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                   F.max(F.size("places")).alias("agree"),
                   F.max(F.when(F.col("value") == F.col("filled"), F.size("places"))).alias("own"),
                   F.max("run").alias("run"), F.max("copied").alias("copied")))
    slot = F.col("value") != 0
    return (values.groupBy(*item)
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_found"),
                 F.sum(F.when(slot, F.col("agree"))).alias("agree"),
                 F.sum(F.when(slot, F.coalesce("own", F.lit(0)))).alias("own"),
                 F.sum(F.when(slot, F.size("places"))).alias("slots"),
                 F.max("run").alias("run"), F.max("copied").alias("copied"))
            .join(sizes.withColumnsRenamed({"item_id": "of_item", "item_digest": "of"}),
                  F.col("item_id").eqNullSafe(F.col("of_item")) & (F.col("item_digest") == F.col("of")))
            .where(F.col("copied") | ((F.col("run") | (F.col("n_found") >= min_share * F.col("n_windows")))
                                      & (F.col("slots").isNull() | (F.col("agree") >= min_share * F.col("slots")))))
            .select("doc_id", "digest", "item_id", "n_words", (F.col("n_found") / F.col("n_windows")).alias("share"),
                    F.coalesce(F.col("own") == F.col("slots"), F.lit(True)).alias("exact")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 5, min_share: float = 0.8,
                      min_run: int = 13, min_words: int = 4) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item or long part of one, with all their columns.

    Items of fewer than ``min_words`` words are no reason to drop a document.
    """
    found = (find_questions(docs, benchmark, size, min_share, min_run).where(F.col("n_words") >= min_words)
             .select(F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest")).distinct())
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"])
                     & (F.xxhash64(docs["text"]) == found["_digest"]), "left_anti")
