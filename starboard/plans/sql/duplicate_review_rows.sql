SELECT reviewerID, asin, reviewTime, overall, summary, count(*) AS copies
FROM book_reviews
GROUP BY reviewerID, reviewerName, asin, overall, reviewTime, unixReviewTime, verified, vote, style, summary, reviewText
HAVING count(*) > 1
