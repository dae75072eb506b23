r"""Find personal data: four kinds by their form, further identifiers by their context.

E-mail and IP addresses, card and phone numbers are found by patterns.  They are
the seeds of a bootstrap: the one or two words before an entity are its contexts,
and a context that hardly ever precedes anything but identifiers vouches for the
unknown ones (tokens rich in digits) that follow it.  Contexts and identifiers are
scored in turn over the graph that links them, until the scores settle.  Long
random strings, as keys are made of, count as weak seeds.

Everything runs on built-in functions.  Matches are marked by a single
``regexp_replace`` and cut out by ``split``, which also gives their positions.
The patterns never try a start inside a run that has failed already, and use
possessive loops, so that long runs cost neither quadratic time nor stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starboard.llm.tables import written

#: Marks both ends of a match; not a character, so texts hardly hold it.
_MARK, _STAND_IN = "\uffff", "\ufffe"

KINDS = ("email", "ip", "card", "phone")
OTHER = "id"

_TOKEN = "A-Za-z0-9_.@+%/-"
_PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++", None),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    # at least 8 characters and 3 digits
    OTHER: (rf"(?<![{_TOKEN}])(?=[{_TOKEN}]{{8}})(?=(?:[A-Za-z_.@+%/-]*+[0-9]){{3}})[{_TOKEN}]++", None),
}

#: Contexts need this many different identifiers and this trust to vouch for more.
MIN_SUPPORT, MIN_TRUST = 5, 0.5

#: An identifier is believed this much less than its best context.
DAMPING = 0.8

#: Long strings that change between letters and digits many times look like keys; they count this much as seeds.
_RANDOM, RANDOM_SCORE = r"^(?=.{16})(?:.*?[A-Za-z][0-9]){4}", 0.6

_WORD = r"[\p{L}\p{N}_]++[^\p{L}\p{N}_]*+"


def _matches(text: Column, kind: str) -> Column:
    """All matches in order: ``kind, i, value, size, gap`` (characters since the last match) and ``before``."""
    pattern, needs = _PATTERNS[kind]
    parts = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK)

    def listed(parts: Column) -> Column:
        def match(i: Column) -> Column:
            gap, value = F.get(parts, 2 * i), F.get(parts, 2 * i + 1)
            return F.struct(F.lit(kind).alias("kind"), i.alias("i"), value.alias("value"),
                            F.length(value).cast("long").alias("size"), F.length(gap).cast("long").alias("gap"),
                            F.right(gap, F.lit(64)).alias("before"))

        count = ((F.size(parts) - 1) / 2).cast("int")
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), match))

    # the one-element array makes Spark evaluate the pattern once per text, not once per match
    found = F.get(F.transform(F.array(parts), listed), F.lit(0))
    return F.coalesce(found if needs is None else F.when(F.contains(text, F.lit(needs)), found), F.array())


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    octet = lambda part: F.regexp_replace(part, "^0+", "")
    small = lambda part: (F.length(octet(part)) < 3) | ((F.length(octet(part)) == 3) & (octet(part) <= "255"))
    return (F.when(kind == "ip", F.forall(F.split(value, r"\."), small))
            .when(kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(8, 15))
            .otherwise(True))


def find_entities(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, copies, kind, start, end, value, contexts``: entities by form, and unknown identifiers.

    Positions count characters; ``end`` is exclusive.  ``contexts`` are the last word
    before and the last two, in lower case with what stands between.  ``digest``
    (the built-in hash of the text) tells rows with the same ``doc_id`` apart;
    repeated rows appear once, ``copies`` is their number.
    """
    text = F.when(F.contains("text", F.lit(_MARK)), F.translate("text", _MARK, _STAND_IN)).otherwise(F.col("text"))
    texts = (docs.where(F.col("text").rlike("[0-9@]"))
             .select("doc_id", F.xxhash64("text").alias("digest"), text.alias("text")))
    matches = F.concat(*[_matches(F.col("text"), kind) for kind in _PATTERNS])
    found = texts.select("doc_id", "digest", F.explode(matches).alias("m"))
    rows = (found.groupBy("doc_id", "digest", "m.kind", "m.i").agg(F.count("*").alias("copies"), F.min("m").alias("m"))
            .select("doc_id", "digest", "copies", "m.*"))
    so_far = Window.partitionBy("doc_id", "digest", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    token = F.col("kind") == OTHER
    value = F.when(token, F.rtrim(F.col("value"), F.lit("./-+@%_"))).otherwise(F.col("value"))
    placed = (rows.withColumn("start", end - F.col("size")).withColumn("value", value)
              .withColumn("end", F.col("start") + F.length("value"))
              .where(_valid(F.col("kind"), F.col("value"))))
    # an identifier that overlaps an entity is part of it
    in_order = Window.partitionBy("doc_id", "digest").orderBy("start", "end")
    last_end = F.max(F.when(~token, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(~token, F.col("start"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    last = lambda n: F.regexp_extract("before", f"(?:^|(?<![\\p{{L}}\\p{{N}}_]))((?:{_WORD}){{{n}}})$", 1)
    contexts = F.array(*[F.lower(last(n)) for n in (1, 2)])
    return (placed.withColumn("inside", token & ((F.coalesce(last_end, F.lit(0)) > F.col("start"))
                                                 | (F.coalesce(next_start, F.col("end")) < F.col("end"))))
            .where("not inside")
            .select("doc_id", "digest", "copies", "kind", "start", "end", "value",
                    F.filter(contexts, lambda c: c != "").alias("contexts")))


def _selective_contexts(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``context, selectivity``: contexts with enough identifiers, and how often it is one that follows them."""
    frequent = written(pairs.groupBy("context").agg(F.count("*").alias("support"), F.sum("n").alias("followed"))
                       .where(F.col("support") >= MIN_SUPPORT), "frequent-contexts")
    words = docs.select(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)).alias("words"))
    others = F.greatest(F.size("words") - 1, F.lit(0))
    two = F.zip_with(F.slice("words", F.lit(1), others), F.slice("words", F.lit(2), others), lambda a, b: F.concat(a, b))
    seen = (words.select(F.explode(F.concat("words", two)).alias("context")).join(frequent, "context", "left_semi")
            .groupBy("context").agg(F.count("*").alias("seen")))
    selectivity = F.col("followed") / F.greatest("followed", F.coalesce("seen", F.lit(0)))
    return (frequent.join(seen, "context", "left").select("context", selectivity.alias("selectivity"))
            .where(F.col("selectivity") >= MIN_TRUST))


def trusted_identifiers(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """``value, context`` of identifiers whose context vouches for them.

    A context's trust is the mean score of the different identifiers after it,
    times the share of its occurrences that an identifier follows.  An identifier's
    score is 1 for seeds, else that of its best context, damped.
    """
    prior = F.when(F.col("kind") != OTHER, 1.0).when(F.col("value").rlike(_RANDOM), RANDOM_SCORE).otherwise(0.0)
    pairs = written(entities.select("value", "copies", (F.col("kind") != OTHER).alias("seed"), prior.alias("prior"),
                                    F.explode("contexts").alias("context"))
                    .groupBy("context", "value").agg(F.max("seed").alias("seed"), F.max("prior").alias("prior"),
                                                     F.sum("copies").alias("n")), "context-pairs")
    graph = written(pairs.join(_selective_contexts(docs, pairs), "context"), "selective-contexts")
    scored = graph.withColumn("score", F.col("prior"))
    changed = 1.0 if graph.count() else 0.0
    while changed > 0.01:
        contexts = scored.groupBy("context").agg((F.avg("score") * F.first("selectivity")).alias("trust"))
        best = scored.join(contexts, "context").groupBy("value").agg(F.max("trust").alias("best"))
        after = (scored.select(*graph.columns, F.col("score").alias("before")).join(best, "value")
                 .withColumn("score", F.greatest("prior", DAMPING * F.col("best"))))
        scored = written(after, "identifier-scores")
        changed = scored.agg(F.max(F.col("score") - F.col("before"))).first()[0]
    trusted = (scored.groupBy("context").agg((F.avg("score") * F.first("selectivity")).alias("trust"))
               .where(F.col("trust") >= MIN_TRUST))
    return graph.where("not seed").join(trusted, "context", "left_semi").select("value", "context")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, entities``: one row per input row.

    ``entities`` is a sorted array of ``(rank, kind, start, end)``; ``rank`` is
    the kind's place in ``KINDS``, with identifiers found by their context last.
    Texts without any, NULL texts included, have an empty array.
    """
    entities = written(find_entities(docs), "entities")
    known = entities.where(F.col("kind") != OTHER)
    new = (entities.where(F.col("kind") == OTHER).withColumn("context", F.explode("contexts"))
           .join(trusted_identifiers(docs, entities), ["value", "context"], "left_semi")
           .drop("context").dropDuplicates(["doc_id", "digest", "start"]))
    rank = F.array_position(F.array(*[F.lit(k) for k in (*KINDS, OTHER)]), F.col("kind")).cast("int")
    spans = (known.unionByName(new).groupBy(F.col("doc_id").alias("of_id"), F.col("digest").alias("of"))
             .agg(F.array_sort(F.collect_list(F.struct(rank.alias("rank"), "kind", "start", "end"))).alias("entities")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("digest"))
    return (rows.join(spans, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("digest") == F.col("of")), "left")
            .select("doc_id", "digest", F.coalesce("entities", F.array()).alias("entities")))
