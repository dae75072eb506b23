WITH board AS (
  SELECT reviewerID, count(*) AS users_review_number
  FROM book_reviews
  GROUP BY reviewerID
  ORDER BY users_review_number DESC NULLS LAST, reviewerID ASC NULLS LAST
  LIMIT 10
), names AS (
  SELECT reviewerID, min(reviewerName) AS reviewerName
  FROM book_reviews
  WHERE reviewerID IS NOT NULL
  GROUP BY reviewerID
)
SELECT b.reviewerID AS reviewerId, b.users_review_number, n.reviewerName
FROM board b LEFT JOIN names n ON b.reviewerID = n.reviewerID
ORDER BY b.users_review_number DESC NULLS LAST, b.reviewerID ASC NULLS LAST
