WITH names AS (
  SELECT DISTINCT reviewerID, reviewerName FROM book_reviews
  WHERE reviewerID IS NOT NULL AND reviewerName IS NOT NULL
)
SELECT reviewerID AS reviewerId, count(*) AS name_count, list_sort(list(reviewerName)) AS names
FROM names
GROUP BY reviewerID
HAVING count(*) >= 2
