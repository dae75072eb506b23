SELECT asin, count(*) AS products_review_count
FROM book_reviews
GROUP BY asin
