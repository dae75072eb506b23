SELECT asin, count(*) AS products_review_count, 'https://www.amazon.com/dp/' || asin AS url
FROM book_reviews
GROUP BY asin
ORDER BY products_review_count DESC NULLS LAST, asin ASC NULLS LAST
LIMIT 10
