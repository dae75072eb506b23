WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1996, 2019)),
counts AS (
  SELECT y.year, r.reviewerID AS reviewerId, count(*) AS users_review_number
  FROM book_reviews r JOIN years y ON strpos(r.reviewTime, CAST(y.year AS VARCHAR)) > 0
  GROUP BY y.year, r.reviewerID
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY users_review_number DESC NULLS LAST,
                                                     reviewerId ASC NULLS LAST) AS rn
  FROM counts
)
SELECT year, CAST(rn AS INTEGER) AS rank, reviewerId, users_review_number
FROM ranked WHERE rn <= 5
