SELECT asin, sum(overall) AS total_points, count(*) AS review_numbers
FROM book_reviews
GROUP BY asin
