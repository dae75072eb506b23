SELECT asin,
       count(*) AS review_count,
       count(*) FILTER (WHERE overall = 5.0) AS five_stars,
       count(*) FILTER (WHERE overall = 1.0) AS one_stars,
       count(*) FILTER (WHERE overall IS NOT NULL AND overall <> 5.0 AND overall <> 1.0) AS other_points,
       sum(overall) AS total_points,
       sum(overall) / count(*) AS ratings,
       'https://www.amazon.com/dp/' || asin AS url
FROM book_reviews
WHERE asin IS NOT NULL
GROUP BY asin
