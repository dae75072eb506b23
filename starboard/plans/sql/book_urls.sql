SELECT DISTINCT asin, 'https://www.amazon.com/dp/' || asin AS url
FROM book_reviews
WHERE asin IS NOT NULL
