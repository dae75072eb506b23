SELECT asin, count(*) AS number_of_five_stars, 'https://www.amazon.com/dp/' || asin AS url
FROM book_reviews
WHERE overall = 5.0
GROUP BY asin
ORDER BY number_of_five_stars DESC NULLS LAST, asin ASC NULLS LAST
LIMIT 10
