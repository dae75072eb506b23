SELECT overall, count(*) AS reviews
FROM book_reviews
WHERE overall IS NULL OR overall NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)
GROUP BY overall
