WITH totals AS (
  SELECT asin, sum(overall) AS total_points, count(*) AS review_numbers
  FROM book_reviews GROUP BY asin
), by_points AS (
  SELECT * FROM totals ORDER BY total_points DESC NULLS LAST, asin ASC NULLS LAST LIMIT 100
), by_count AS (
  SELECT * FROM totals ORDER BY review_numbers DESC NULLS LAST, asin ASC NULLS LAST LIMIT 100
)
SELECT p.asin, p.total_points, p.review_numbers
FROM by_points p JOIN by_count c ON p.asin = c.asin
