WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1996, 2019)),
totals AS (
  SELECT y.year, r.asin, sum(r.overall) AS total_points, count(*) AS review_numbers
  FROM book_reviews r JOIN years y ON strpos(r.reviewTime, CAST(y.year AS VARCHAR)) > 0
  GROUP BY y.year, r.asin
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY year ORDER BY total_points DESC NULLS LAST, asin ASC NULLS LAST) AS by_points,
    row_number() OVER (PARTITION BY year ORDER BY review_numbers DESC NULLS LAST, asin ASC NULLS LAST) AS by_count
  FROM totals
)
SELECT year, asin, total_points, review_numbers
FROM ranked
WHERE by_points <= 100 AND by_count <= 100 AND asin IS NOT NULL
