"""Keep documents whose lines are mostly content.

Each line gets a few surface features.  A linear-chain conditional random field
with two labels, content and boilerplate, is trained on labelled documents, and
Viterbi decoding labels the lines of every document.  A document stays if
content lines hold enough of its text, and if it passes two plain rules on
length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starboard.config import ship_package
from starboard.llm.hashing import SpanHashes, Words, mixed, slices

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARKS = np.isin(np.arange(256), list(b"!?=_~^{}[]\\/"))
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?:\"')"))
_WINDOW = 8
_FEATURES = 9

METRICS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "content_share": "double", "base_failed": "boolean", "kept": "boolean"}


class Crf(NamedTuple):
    """Score of the label content over boilerplate per feature, and of label changes."""

    weights: np.ndarray
    transitions: np.ndarray


class Lines(NamedTuple):
    """Features of the lines of several texts, and counts per text."""

    text: np.ndarray
    features: np.ndarray
    chars: np.ndarray
    counts: dict[str, np.ndarray]


def _repeated(keys: np.ndarray) -> np.ndarray:
    _, where, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[where] > 1


def describe_lines(texts: list[bytes]) -> Lines:
    r"""Lines are the parts between ``\n``; words are runs without ASCII white space."""
    words = Words(texts)
    n, data = len(texts), words.data
    line_end = data == 10
    line_end[words.text_ends - 1] = True  # the blank after each text
    ends = np.flatnonzero(line_end)
    starts = np.r_[0, ends[:-1] + 1]
    text = np.searchsorted(words.text_ends - 1, ends)
    line_of_word = np.searchsorted(ends, words.starts)

    # words in windows that occur twice or more in their text
    first, hashes = words.windows(_WINDOW)
    again = first[_repeated(hashes ^ mixed(words.text[first].astype(np.uint64) + np.uint64(1)))]
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + _WINDOW, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    def per_line(mask) -> np.ndarray:
        return np.bincount(line_of_word[mask], minlength=len(ends))

    def total(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(mask)[ends]])

    n_words = per_line(slice(None))
    lead = (data & 0xC0) != 0x80  # first bytes of characters
    chars = total(lead & ~words.blank)
    symbols = total(_SYMBOLS[data])
    accented = np.r_[False, (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)]  # upper-case Latin letters
    upper = total((data >= 65) & (data <= 90) | accented)

    keys = words.spans.of(starts, ends) ^ mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(ends), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    later &= n_words > 0
    same = np.r_[False, words.hashes[1:] == words.hashes[:-1]]

    size = np.maximum(chars, 1)
    closed = _SENTENCE_ENDS[data[np.maximum(ends - 1, 0)]]
    evidence = np.log1p(n_words)[:, None] / 2  # a long line says more than a short one
    features = np.stack([
        np.ones(len(ends)),
        np.minimum(1, 8 * symbols / size),
        np.minimum(1, 8 * total(_MARKS[data]) / size),
        upper / size > 0.5,
        per_line(repeated) / np.maximum(n_words, 1),
        later,
        np.minimum(1, 3 * per_line(same) / np.maximum(n_words, 1)),
        n_words < 4,
        ~closed,
    ], 1) * evidence

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, values, minlength=n).astype(np.int64)

    return Lines(text, features, chars, {
        "n_words": by_text(n_words), "word_chars": by_text(chars), "n_symbols": by_text(symbols),
        "n_dup_lines": by_text(later), "n_repeat_words": by_text(per_line(repeated))})


def viterbi(scores: list[float], transitions: np.ndarray) -> list[bool]:
    """The best labels for one text; ``scores`` favour content over boilerplate line by line."""
    (bb, bc), (cb, cc) = transitions.tolist()
    junk, content, back = 0.0, 0.0, []
    for i, score in enumerate(scores):
        if i:
            from_content = (junk + bb < content + cb, junk + bc < content + cc)
            junk, content = max(junk + bb, content + cb), max(junk + bc, content + cc)
            back.append(from_content)
        content += score
    label = content >= junk
    labels = [label]
    for from_content in reversed(back):
        label = from_content[label]
        labels.append(label)
    return labels[::-1]


def train_crf(chains: list[tuple[np.ndarray, np.ndarray]], steps: int = 80, rate: float = 0.15,
              penalty: float = 1e-3) -> Crf:
    """Fit by gradient ascent on the mean log-likelihood of ``(features, labels)`` chains."""
    length = max(len(y) for _, y in chains)
    x = np.zeros((len(chains), length, _FEATURES))
    y = np.zeros((len(chains), length), int)
    on = np.zeros((len(chains), length), bool)
    for i, (features, labels) in enumerate(chains):
        x[i, :len(labels)], y[i, :len(labels)], on[i, :len(labels)] = features, labels, True
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][on[:, 1:]], y[:, 1:][on[:, 1:]]), 1)
    weights, transitions = np.zeros(_FEATURES), np.zeros((2, 2))
    speed = [np.zeros(_FEATURES), np.zeros((2, 2))]
    lines = on.sum()
    for _ in range(steps):
        local = np.stack([np.zeros(on.shape), x @ weights], 2)
        # forward and backward sums in logs; lines past a chain's end change nothing
        ahead, back = np.zeros_like(local), np.zeros_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, length):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + transitions, 1) + local[:, t]
            ahead[:, t] = np.where(on[:, t, None], step, ahead[:, t - 1])
        for t in range(length - 2, -1, -1):
            step = np.logaddexp.reduce(transitions + (local[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(on[:, t + 1, None], step, 0)
        norm = np.logaddexp.reduce(ahead[:, -1], 1)
        content = np.exp(ahead[:, :, 1] + back[:, :, 1] - norm[:, None]) * on
        pairs = np.exp(ahead[:, :-1, :, None] + transitions + (local + back)[:, 1:, None, :]
                       - norm[:, None, None, None]) * on[:, 1:, None, None]
        slopes = [np.einsum("ct,ctf->f", y * on - content, x) / lines - penalty * weights,
                  (seen - pairs.sum((0, 1))) / lines - penalty * transitions]
        speed = [0.9 * s + g for s, g in zip(speed, slopes)]
        weights, transitions = weights + rate * speed[0], transitions + rate * speed[1]
    return Crf(weights, transitions)


def fit_line_model(docs: DataFrame, labels: DataFrame, max_docs: int = 2_000, chain: int = 64) -> Crf | None:
    """Train on at most ``max_docs`` labelled documents, chosen by a hash of their ids.

    Every line takes its document's ``quality`` as label; chains are cut at
    ``chain`` lines.  Only line features reach the driver.  Returns None if no
    text has a label.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("binary").alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lines = describe_lines(part.column("text").to_pylist())
                cuts = np.searchsorted(lines.text, np.arange(part.num_rows + 1))
                rows = [lines.features[a:b].astype(np.float32).tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(rows, pa.binary())],
                                                 ["quality", "features"])

    # at most max_docs rows are broadcast, and as many texts stay if rows repeat an id
    sample = (texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.first("quality").cast("long").alias("quality"), F.min("text").alias("text")).select("quality", "text"))
    rows = sorted((int(r[0]), bytes(r[1])) for r in sample.mapInArrow(described, "quality long, features binary").collect())
    chains = []
    for quality, features in rows:
        features = np.frombuffer(features, np.float32).reshape(-1, _FEATURES).astype(float)
        chains += [(features[i:i + chain], np.full(len(features[i:i + chain]), quality))
                   for i in range(0, len(features), chain)]
    return train_crf(chains) if chains else None


def _judge(texts: list[bytes], model: Crf | None, min_content: float) -> dict[str, np.ndarray]:
    lines = describe_lines(texts)
    out = dict(lines.counts)
    out["base_failed"] = (out["n_words"] < 20) | (100 * out["n_repeat_words"] > 30 * out["n_words"])
    content = lines.chars
    if model is not None:
        scores = (lines.features @ model.weights).tolist()
        cuts = np.searchsorted(lines.text, np.arange(len(texts) + 1)).tolist()
        content = content * np.array([label for a, b in zip(cuts, cuts[1:])
                                      for label in viterbi(scores[a:b], model.transitions)])
    share = np.bincount(lines.text, content, minlength=len(texts)) / np.maximum(out["word_chars"], 1)
    return out | {"content_share": share, "kept": ~out["base_failed"] & (share >= min_content)}


def _binary_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))


def score_documents(docs: DataFrame, model: Crf | None, min_content: float = 0.5) -> DataFrame:
    """``doc_id`` and the columns of ``METRICS``, one row per input row.

    ``base_failed``: fewer than 20 words, or over 30 % of them in 8-word windows
    that occur twice or more.  ``kept``: the rest with at least ``min_content``
    of their characters in content lines.  A NULL text is empty and fails;
    without a model every line counts as content.
    """
    ship_package(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _judge(part.column("text").to_pylist(), model, min_content)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(found[c]) for c in METRICS]], ["doc_id", *METRICS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _binary_text(docs.select("doc_id", "text")).mapInArrow(
        scored, ", ".join(f"{c} {t}" for c, t in {"doc_id": id_type, **METRICS}.items()))


def keep_content(docs: DataFrame, model: Crf | None, min_content: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``score_documents`` keeps, with all their columns."""
    ship_package(docs.sparkSession)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(t or "").encode() for t in part.column("text").to_pylist()]
                yield part.filter(pa.array(_judge(texts, model, min_content)["kept"]))

    return docs.mapInArrow(kept, StructType(docs.schema.fields))
