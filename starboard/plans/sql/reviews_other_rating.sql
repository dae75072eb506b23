SELECT reviewerID, reviewerName, asin, overall, reviewTime, unixReviewTime, vote
FROM book_reviews
WHERE overall IS NOT NULL AND overall NOT IN (1.0, 5.0)
