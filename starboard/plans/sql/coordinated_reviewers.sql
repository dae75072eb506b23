WITH RECURSIVE rated AS (
  SELECT DISTINCT reviewerID, asin, overall, unixReviewTime FROM book_reviews
  WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL AND unixReviewTime IS NOT NULL
), linked AS (
  SELECT a.reviewerID AS a, b.reviewerID AS b
  FROM rated a JOIN rated b ON a.asin = b.asin AND a.overall = b.overall AND a.reviewerID <> b.reviewerID
       AND abs(a.unixReviewTime - b.unixReviewTime) <= 30 * 86400
  GROUP BY ALL HAVING count(DISTINCT a.asin) >= 3
), reached AS (
  SELECT a, a AS b FROM linked
  UNION
  SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a
), grouped AS (
  SELECT a AS reviewerId, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
)
SELECT reviewerId, group_id, group_size, (SELECT count(*) FROM linked WHERE a = reviewerId) AS links FROM grouped
