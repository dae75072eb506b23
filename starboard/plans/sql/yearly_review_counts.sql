WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1996, 2019))
SELECT y.year, count(r.reviewTime) AS review_count
FROM years y LEFT JOIN book_reviews r ON strpos(r.reviewTime, CAST(y.year AS VARCHAR)) > 0
GROUP BY y.year
