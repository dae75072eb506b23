WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1996, 2019)),
counts AS (
  SELECT y.year, count(*) AS reviews,
         count(*) FILTER (WHERE r.verified) AS verified_reviews,
         count(*) FILTER (WHERE r.verified IS NULL) AS unknown_verified
  FROM book_reviews r JOIN years y ON strpos(r.reviewTime, CAST(y.year AS VARCHAR)) > 0
  GROUP BY y.year
)
SELECT year, reviews, verified_reviews, unknown_verified,
       CASE WHEN reviews - unknown_verified > 0
            THEN CAST(verified_reviews AS DOUBLE) / (reviews - unknown_verified) END AS verified_share
FROM counts
