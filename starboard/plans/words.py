"""What readers of the most polarised books write."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starboard.plans.analyses import controversial_books

_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def controversial_book_words(reviews: DataFrame, k: int = 10, words_k: int = 10) -> DataFrame:
    """The words that set one-star reviews of polarised books apart from five-star ones, and the reverse.

    Per book of ``controversial_books`` and stars (1 or 5), the ``words_k`` words
    whose share among those reviews leads the share among the others most.
    Words are runs of letters, marks and digits in lower case; a review holds a word
    or not.  Ties go to the smaller word.  Reviews without text are left out.
    """
    books = controversial_books(reviews, k).select("asin")
    stars = F.col("overall").cast("int").alias("stars")
    texts = (reviews.select("asin", "overall", "reviewText")
             .where(F.col("overall").isin(1.0, 5.0) & F.col("reviewText").isNotNull())
             .join(F.broadcast(books), "asin", "left_semi"))  # k books are broadcast
    words = F.array_distinct(F.regexp_extract_all(F.lower("reviewText"), F.lit(_WORD), F.lit(0)))
    held = (texts.select("asin", stars, F.explode(words).alias("word")).groupBy("asin", "word")
            .agg(*[F.count_if(F.col("stars") == s).alias(f"held_{s}") for s in (1, 5)]))
    totals = texts.groupBy("asin").agg(
        *[F.greatest(F.count_if(F.col("overall") == s), F.lit(1)).alias(f"all_{s}") for s in (1, 5)])
    counts = held.join(F.broadcast(totals), "asin")
    # both shares over the common denominator, so that leads compare exactly
    lead = F.col("held_1") * F.col("all_5") - F.col("held_5") * F.col("all_1")
    in_order = Window.partitionBy("asin", "stars").orderBy(F.desc("lead"), "word")
    return (counts.where(lead != 0)
            .withColumns({"stars": F.when(lead > 0, 1).otherwise(5), "lead": F.abs(lead)})
            .withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= words_k)
            .select("asin", "stars", "rank", "word", (F.col("held_1") / F.col("all_1")).alias("one_star_share"),
                    (F.col("held_5") / F.col("all_5")).alias("five_star_share")))
