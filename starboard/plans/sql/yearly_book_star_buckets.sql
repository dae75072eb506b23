WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1996, 2019))
SELECT y.year, r.asin,
       count(*) FILTER (WHERE r.overall = 5.0) AS five_stars,
       count(*) FILTER (WHERE r.overall = 1.0) AS one_stars,
       count(*) FILTER (WHERE r.overall IS NOT NULL AND r.overall <> 5.0 AND r.overall <> 1.0) AS other_points
FROM book_reviews r JOIN years y ON strpos(r.reviewTime, CAST(y.year AS VARCHAR)) > 0
GROUP BY y.year, r.asin
