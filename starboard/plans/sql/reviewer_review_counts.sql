SELECT reviewerID AS reviewerId, count(*) AS users_review_number
FROM book_reviews
GROUP BY reviewerID
