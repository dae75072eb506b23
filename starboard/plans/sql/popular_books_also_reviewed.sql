WITH totals AS (
  SELECT asin, sum(overall) AS points, count(*) AS n FROM book_reviews GROUP BY asin
), popular AS (
  SELECT asin FROM (SELECT asin FROM totals ORDER BY points DESC NULLS LAST, asin ASC NULLS LAST LIMIT 100)
  WHERE asin IN (SELECT asin FROM totals ORDER BY n DESC, asin ASC NULLS LAST LIMIT 100)
), pairs AS (
  SELECT DISTINCT reviewerID, asin FROM book_reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
), shared AS (
  SELECT a.asin, b.asin AS also_asin, count(*) AS shared_reviewers
  FROM pairs a JOIN popular USING (asin) JOIN pairs b ON a.reviewerID = b.reviewerID AND a.asin <> b.asin
  GROUP BY a.asin, b.asin
), ranked AS (
  SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY shared_reviewers DESC, also_asin) AS INTEGER) AS rank,
         also_asin, shared_reviewers
  FROM shared
)
SELECT * FROM ranked WHERE rank <= 5
