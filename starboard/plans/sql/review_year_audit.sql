WITH years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1996, 2019)),
texts AS (
  SELECT reviewTime, count(*) AS reviews FROM book_reviews GROUP BY reviewTime
), matched AS (
  SELECT t.reviewTime, t.reviews,
         CAST(count(y.year) AS INTEGER) AS years_matched
  FROM texts t LEFT JOIN years y ON strpos(t.reviewTime, CAST(y.year AS VARCHAR)) > 0
  GROUP BY t.reviewTime, t.reviews
)
SELECT reviewTime, years_matched, reviews FROM matched WHERE years_matched <> 1
