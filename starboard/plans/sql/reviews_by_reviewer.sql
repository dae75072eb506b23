WITH leader AS (
  SELECT reviewerID FROM book_reviews
  WHERE reviewerID IS NOT NULL
  GROUP BY reviewerID
  ORDER BY count(*) DESC, reviewerID ASC
  LIMIT 1
)
SELECT r.reviewerID, r.reviewerName, r.asin, r.overall, r.reviewTime, r.unixReviewTime, r.vote
FROM book_reviews r JOIN leader l ON r.reviewerID = l.reviewerID
