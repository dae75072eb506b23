SELECT reviewerID AS reviewerId, count(*) AS users_review_number
FROM book_reviews
GROUP BY reviewerID
ORDER BY users_review_number DESC NULLS LAST, reviewerId ASC NULLS LAST
LIMIT 10
