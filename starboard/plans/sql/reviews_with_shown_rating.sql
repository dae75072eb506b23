WITH placed AS (
  SELECT *, count(overall) OVER earlier AS n, avg(overall) OVER earlier AS mean
  FROM book_reviews
  WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
  WINDOW earlier AS (PARTITION BY asin ORDER BY unixReviewTime RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT reviewerID, asin, overall, unixReviewTime, n AS earlier_ratings, mean AS shown_rating FROM placed
UNION ALL
SELECT reviewerID, asin, overall, unixReviewTime, NULL, NULL
FROM book_reviews WHERE asin IS NULL OR unixReviewTime IS NULL
