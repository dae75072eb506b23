SELECT r.reviewerID, r.reviewerName, r.asin, r.overall, r.reviewTime, r.unixReviewTime, r.vote
FROM book_reviews r
WHERE NOT EXISTS (
  SELECT 1 FROM review_takedowns t WHERE t.reviewerID = r.reviewerID AND t.asin = r.asin
)
