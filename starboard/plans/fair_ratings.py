"""Book ratings corrected for how lenient their reviewers are.

Each rating is explained as the overall mean plus a book's effect plus a
reviewer's effect, with a penalty on the size of the effects.  Given the books,
every reviewer's best effect is an average; putting that in leaves one linear
equation per book, which conjugate gradients solve.  Each round is two joins and
two aggregates over the reviewer-book pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starboard.sources.working_set import written


def adjusted_book_ratings(reviews: DataFrame, penalty: float = 5.0, tolerance: float = 5e-4,
                          max_rounds: int = 100) -> DataFrame:
    """Per rated book: asin, rated_reviews and adjusted_rating (mean plus the book's effect).

    Minimises the squared errors over all rated rows plus ``penalty`` (above 0)
    times the squared effects.  Every rating returned is within ``tolerance`` of
    the exact solution: in each equation the book's own weight exceeds all others
    together by ``slack``, so no effect is further off than the largest
    residual / slack.  If ``max_rounds`` do not reach that, an error is raised.

    Each round's steps are written to the work folder, which keeps the plan short
    and lets a lost executor repeat one round only.
    """
    if penalty <= 0:
        raise ValueError(f"penalty must be above 0, got {penalty}")
    rated = reviews.select("reviewerID", "asin", "overall").dropna()
    mean = rated.agg(F.avg("overall")).first()[0] or 0.0
    n = F.count(F.lit(1))
    pairs = written(rated.groupBy("reviewerID", "asin")
                    .agg(n.alias("n"), (F.sum("overall") - n * mean).alias("excess")), "rating-pairs")

    def through_reviewers(steps: DataFrame) -> DataFrame:
        """``asin, back``: what the books' steps do to each book through the reviewers they share."""
        reviewers = (pairs.join(steps, "asin").groupBy("reviewerID")
                     .agg((F.sum(F.col("n") * F.col("step")) / (F.sum("n") + penalty)).alias("shift")))
        return pairs.join(reviewers, "reviewerID").groupBy("asin").agg(F.sum(F.col("n") * F.col("shift")).alias("back"))

    # the equations' right sides, and the slack of each
    lenient = pairs.groupBy("reviewerID").agg((F.sum("excess") / (F.sum("n") + penalty)).alias("lenience"),
                                              (F.sum("n") / (F.sum("n") + penalty)).alias("known"))
    books = (pairs.join(lenient, "reviewerID").groupBy("asin")
             .agg(F.sum("n").alias("rows"), F.sum(F.col("excess") - F.col("n") * F.col("lenience")).alias("residual"),
                  (penalty + F.sum(F.col("n") * (1 - F.col("known")))).alias("slack")))
    weight = F.col("rows") + penalty
    state = written(books.withColumn("effect", F.lit(0.0)).withColumn("step", F.col("residual") / weight), "book-effects")
    for _ in range(max_rounds):
        worst = state.agg(F.max(F.abs("residual") / F.col("slack"))).first()[0] or 0.0
        if worst <= tolerance:
            return state.select("asin", F.col("rows").cast("bigint").alias("rated_reviews"),
                                (F.lit(mean) + F.col("effect")).alias("adjusted_rating"))
        moved = written(state.join(through_reviewers(state.select("asin", "step")), "asin")
                        .withColumn("image", weight * F.col("step") - F.col("back")).drop("back"), "book-steps")
        inner = lambda a, b: F.sum(F.col(a) * F.col(b) / weight)
        energy, rr, ri, ii = moved.agg(F.sum(F.col("step") * F.col("image")), inner("residual", "residual"),
                                       inner("residual", "image"), inner("image", "image")).first()
        length = rr / energy
        left = F.col("residual") - length * F.col("image")
        keep = max(rr - 2 * length * ri + length**2 * ii, 0.0) / rr
        state = moved.select(
            "asin", "rows", "slack", left.alias("residual"), (F.col("effect") + length * F.col("step")).alias("effect"),
            (left / weight + keep * F.col("step")).alias("step"))
    raise RuntimeError(f"ratings are still off by up to {worst:.2g} after {max_rounds} rounds")
