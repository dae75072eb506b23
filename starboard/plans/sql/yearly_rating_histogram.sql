WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1996, 2019))
SELECT y.year, r.overall, count(*) AS reviews
FROM book_reviews r JOIN years y ON strpos(r.reviewTime, CAST(y.year AS VARCHAR)) > 0
GROUP BY y.year, r.overall
