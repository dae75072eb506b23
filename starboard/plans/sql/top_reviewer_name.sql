WITH leader AS (
  SELECT reviewerID, count(*) AS n
  FROM book_reviews
  GROUP BY reviewerID
  ORDER BY n DESC NULLS LAST, reviewerID ASC NULLS LAST
  LIMIT 1
)
SELECT l.reviewerID AS reviewerId,
       (SELECT min(r.reviewerName) FROM book_reviews r WHERE r.reviewerID = l.reviewerID) AS reviewerName
FROM leader l
WHERE l.reviewerID IS NOT NULL
