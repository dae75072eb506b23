WITH valid AS (WITH lines AS (
  SELECT file_name, line_number, arrived_at, value,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS t
  FROM review_lines
), objs AS (
  SELECT *, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN CAST(t AS JSON) END END AS j
  FROM lines
  WHERE coalesce(t, '') <> ''
), fields AS (
  SELECT file_name, line_number, arrived_at, value, j,
         coalesce(CASE WHEN json_type(j, '$.reviewerID') = 'VARCHAR'
                        AND json_extract_string(j, '$.reviewerID') <> ''
                       THEN json_extract_string(j, '$.reviewerID') END,
                  CASE WHEN json_type(j, '$.reviewerId') = 'VARCHAR'
                        AND json_extract_string(j, '$.reviewerId') <> ''
                       THEN json_extract_string(j, '$.reviewerId') END) AS reviewerID,
         CASE WHEN json_type(j, '$.reviewerName') = 'VARCHAR' THEN json_extract_string(j, '$.reviewerName') END AS reviewerName,
         CASE WHEN json_type(j, '$.asin') = 'VARCHAR' AND json_extract_string(j, '$.asin') <> ''
              THEN json_extract_string(j, '$.asin') END AS asin,
         CASE WHEN json_type(j, '$.overall') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract(j, '$.overall') AS DOUBLE)
              WHEN json_type(j, '$.overall') = 'VARCHAR'
                THEN TRY_CAST(json_extract_string(j, '$.overall') AS DOUBLE) END AS overall,
         CASE WHEN json_type(j, '$.reviewTime') = 'VARCHAR' THEN json_extract_string(j, '$.reviewTime') END AS reviewTime,
         CASE WHEN json_type(j, '$.unixReviewTime') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(j, '$.unixReviewTime') AS BIGINT)
              WHEN json_type(j, '$.unixReviewTime') = 'DOUBLE'
                AND CAST(json_extract(j, '$.unixReviewTime') AS DOUBLE) = floor(CAST(json_extract(j, '$.unixReviewTime') AS DOUBLE))
                THEN CAST(CAST(json_extract(j, '$.unixReviewTime') AS DOUBLE) AS BIGINT) END AS unixReviewTime,
         CASE WHEN json_type(j, '$.verified') = 'BOOLEAN' THEN CAST(json_extract(j, '$.verified') AS BOOLEAN) END AS verified,
         CASE WHEN json_type(j, '$.summary') = 'VARCHAR' THEN json_extract_string(j, '$.summary') END AS summary,
         CASE WHEN json_type(j, '$.reviewText') = 'VARCHAR' THEN json_extract_string(j, '$.reviewText') END AS reviewText
  FROM objs
)
SELECT file_name, line_number, arrived_at, reviewerID, reviewerName, asin, overall, reviewTime,
       unixReviewTime, verified, summary, reviewText
FROM fields
WHERE j IS NOT NULL AND reviewerID IS NOT NULL AND asin IS NOT NULL
),
lagged AS (
  SELECT strftime(arrived_at, '%Y-%m') AS arrival_month,
         (epoch(arrived_at) - unixReviewTime) / 86400.0 AS lag_days,
         unixReviewTime
  FROM valid
)
SELECT arrival_month,
       CASE WHEN unixReviewTime IS NULL THEN 'unknown'
            WHEN lag_days < 0 THEN 'future'
            WHEN lag_days < 7 THEN 'within_7_days'
            WHEN lag_days < 60 THEN 'within_60_days'
            ELSE 'older' END AS lag_bucket,
       count(*) AS reviews
FROM lagged
GROUP BY 1, 2
