SELECT reviewerID, reviewerName, asin, overall, reviewTime, unixReviewTime, vote
FROM book_reviews
