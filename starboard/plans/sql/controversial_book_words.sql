WITH counts AS (
  SELECT asin, count(*) FILTER (overall = 5.0) AS five, count(*) FILTER (overall = 1.0) AS one,
         count(*) FILTER (overall NOT IN (1.0, 5.0)) AS other
  FROM book_reviews WHERE asin IS NOT NULL GROUP BY asin
), books AS (
  SELECT asin FROM counts WHERE five > other AND one > other AND other > 0
  ORDER BY (five + one) / other DESC, asin LIMIT 10
), texts AS (
  SELECT row_number() OVER () AS review, asin, CAST(overall AS INTEGER) AS stars, reviewText
  FROM book_reviews JOIN books USING (asin) WHERE overall IN (1.0, 5.0) AND reviewText IS NOT NULL
), held AS (
  SELECT DISTINCT review, asin, stars, unnest(regexp_extract_all(lower(reviewText), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM texts
), totals AS (
  SELECT asin, greatest(count(*) FILTER (stars = 1), 1) AS all_1, greatest(count(*) FILTER (stars = 5), 1) AS all_5
  FROM texts GROUP BY asin
), shares AS (
  SELECT asin, word, count(*) FILTER (stars = 1) AS held_1, count(*) FILTER (stars = 5) AS held_5, all_1, all_5
  FROM held JOIN totals USING (asin) GROUP BY asin, word, all_1, all_5
), leads AS (
  SELECT *, held_1 * all_5 - held_5 * all_1 AS lead FROM shares
), ranked AS (
  SELECT *, CASE WHEN lead > 0 THEN 1 ELSE 5 END AS stars,
         row_number() OVER (PARTITION BY asin, lead > 0 ORDER BY abs(lead) DESC, word) AS place
  FROM leads WHERE lead <> 0
)
SELECT asin, stars, CAST(place AS INTEGER) AS rank, word, held_1 / all_1 AS one_star_share, held_5 / all_5 AS five_star_share
FROM ranked WHERE place <= 10
