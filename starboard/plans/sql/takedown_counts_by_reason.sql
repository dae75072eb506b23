WITH triples AS (
  SELECT DISTINCT reviewerID, asin,
         CASE WHEN reason IS NULL OR regexp_replace(reason, '^\s+|\s+$', '', 'g') = ''
              THEN 'unknown' ELSE lower(regexp_replace(reason, '^\s+|\s+$', '', 'g')) END AS reason
  FROM review_takedowns
)
SELECT t.reason,
       count(*) AS takedowns,
       (SELECT count(*) FROM book_reviews r JOIN triples u
          ON r.reviewerID = u.reviewerID AND r.asin = u.asin
        WHERE u.reason = t.reason) AS removed_reviews
FROM triples t
GROUP BY t.reason
