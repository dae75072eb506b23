SELECT reviewerID AS reviewerId, asin, count(*) AS review_count,
       list(overall ORDER BY unixReviewTime ASC NULLS LAST, overall ASC NULLS LAST) AS ratings
FROM book_reviews
WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
GROUP BY reviewerID, asin
HAVING count(*) > 1
