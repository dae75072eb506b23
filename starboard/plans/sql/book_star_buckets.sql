SELECT asin,
       count(*) FILTER (WHERE overall = 5.0) AS five_stars,
       count(*) FILTER (WHERE overall = 1.0) AS one_stars,
       count(*) FILTER (WHERE overall IS NOT NULL AND overall <> 5.0 AND overall <> 1.0) AS other_points
FROM book_reviews
GROUP BY asin
