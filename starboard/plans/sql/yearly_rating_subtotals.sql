WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1996, 2019)),
tagged AS (
  SELECT y.year, trim(r.style.format, ' ') AS format, r.verified, r.overall
  FROM book_reviews r JOIN years y ON strpos(r.reviewTime, CAST(y.year AS VARCHAR)) > 0
)
SELECT year, format, verified,
       concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(format) = 0 THEN 'format' END,
                 CASE WHEN grouping(verified) = 0 THEN 'verified' END) AS "by",
       count(*) AS reviews, avg(overall) AS mean_rating
FROM tagged GROUP BY CUBE (year, format, verified)
