WITH dated AS (
  SELECT asin, overall, CAST(floor(unixReviewTime / 86400.0) AS INTEGER) AS day
  FROM book_reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL
), book_days AS (
  SELECT DISTINCT asin, day FROM dated
), periods AS (
  SELECT a.asin, a.day AS first, b.day AS last
  FROM book_days a JOIN book_days b ON a.asin = b.asin AND b.day BETWEEN a.day AND a.day + 29
), store_days AS (
  SELECT day, count(*) AS reviews FROM dated GROUP BY day
), spans AS (
  SELECT first, last, (SELECT sum(reviews) FROM store_days WHERE day BETWEEN first AND last) AS in_store
  FROM (SELECT DISTINCT first, last FROM periods)
), counted AS (
  SELECT p.asin, p.first, p.last, count(*) AS c, avg(d.overall) AS mean_rating
  FROM periods p JOIN dated d ON d.asin = p.asin AND d.day BETWEEN p.first AND p.last
  GROUP BY p.asin, p.first, p.last HAVING count(*) >= 5
), compared AS (
  SELECT c.*, b.total, b.total * s.in_store / (SELECT count(*) FROM dated) AS expected
  FROM counted c JOIN spans s USING (first, last)
  JOIN (SELECT asin, count(*) AS total FROM dated GROUP BY asin) b USING (asin)
), scored AS (
  SELECT *, c * ln(c / expected) + CASE WHEN total > c THEN (total - c) * ln((total - c) / (total - expected)) ELSE 0 END AS score
  FROM compared WHERE c > expected
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY score DESC, last - first, first) AS place FROM scored
)
SELECT asin, DATE '1970-01-01' + first AS first_date, DATE '1970-01-01' + last AS last_date,
       c AS reviews, expected, score, mean_rating
FROM ranked WHERE place = 1
