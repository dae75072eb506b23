WITH five AS (
  SELECT asin, count(*) AS five_stars FROM book_reviews WHERE overall = 5.0 GROUP BY asin
), one AS (
  SELECT asin, count(*) AS one_stars FROM book_reviews WHERE overall = 1.0 GROUP BY asin
), other AS (
  SELECT asin, count(*) AS other_points FROM book_reviews
  WHERE overall <> 5.0 AND overall <> 1.0 GROUP BY asin
)
SELECT f.asin, f.five_stars, o.one_stars, t.other_points,
       CAST(f.five_stars + o.one_stars AS DOUBLE) / t.other_points AS ratio,
       'https://www.amazon.com/dp/' || f.asin AS url
FROM five f JOIN one o ON f.asin = o.asin JOIN other t ON f.asin = t.asin
WHERE f.five_stars > t.other_points AND o.one_stars > t.other_points
ORDER BY ratio DESC NULLS LAST, f.asin ASC NULLS LAST
LIMIT 10
