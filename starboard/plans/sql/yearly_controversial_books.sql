WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1996, 2019)),
tagged AS (
  SELECT y.year, r.asin, r.overall
  FROM book_reviews r JOIN years y ON strpos(r.reviewTime, CAST(y.year AS VARCHAR)) > 0
  WHERE r.asin IS NOT NULL
), five AS (
  SELECT year, asin, count(*) AS five_stars FROM tagged WHERE overall = 5.0 GROUP BY year, asin
), one AS (
  SELECT year, asin, count(*) AS one_stars FROM tagged WHERE overall = 1.0 GROUP BY year, asin
), other AS (
  SELECT year, asin, count(*) AS other_points FROM tagged
  WHERE overall <> 5.0 AND overall <> 1.0 GROUP BY year, asin
), polar AS (
  SELECT f.year, f.asin, f.five_stars, o.one_stars, t.other_points,
         CAST(f.five_stars + o.one_stars AS DOUBLE) / t.other_points AS ratio
  FROM five f
  JOIN one o ON f.year = o.year AND f.asin = o.asin
  JOIN other t ON f.year = t.year AND f.asin = t.asin
  WHERE f.five_stars > t.other_points AND o.one_stars > t.other_points
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY ratio DESC NULLS LAST, asin ASC NULLS LAST) AS rn
  FROM polar
)
SELECT year, CAST(rn AS INTEGER) AS rank, asin, five_stars, one_stars, other_points, ratio,
       'https://www.amazon.com/dp/' || asin AS url
FROM ranked WHERE rn <= 5
