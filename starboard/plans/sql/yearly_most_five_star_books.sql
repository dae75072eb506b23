WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1996, 2019)),
counts AS (
  SELECT y.year, r.asin, count(*) AS number_of_five_stars
  FROM book_reviews r JOIN years y ON strpos(r.reviewTime, CAST(y.year AS VARCHAR)) > 0
  WHERE r.overall = 5.0
  GROUP BY y.year, r.asin
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY number_of_five_stars DESC NULLS LAST,
                                                     asin ASC NULLS LAST) AS rn
  FROM counts
)
SELECT year, CAST(rn AS INTEGER) AS rank, asin, number_of_five_stars,
       'https://www.amazon.com/dp/' || asin AS url
FROM ranked WHERE rn <= 5
