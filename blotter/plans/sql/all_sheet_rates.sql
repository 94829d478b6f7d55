WITH cells AS (
    SELECT sheet_id, row_no, unnest(range(11, 20)) AS sheet_column,
           trim(unnest([c11, c12, c13, c14, c15, c16, c17, c18, c19]), ' ') AS cell
    FROM graduation_sheets),
rates AS (
    SELECT sheet_id, sheet_column,
           (max(cell) FILTER (row_no = 1 AND regexp_full_match(cell, '\d{4}')))::BIGINT AS year,
           (max(cell) FILTER (row_no = 2 AND regexp_full_match(cell, '\d+(\.\d+)?')))::DOUBLE
               AS grad_rate
    FROM cells GROUP BY ALL)
SELECT *, CASE WHEN year IS NULL THEN 'no_year'
               WHEN grad_rate IS NULL THEN 'no_rate'
               WHEN count(*) OVER (PARTITION BY sheet_id, year) > 1 THEN 'repeated_year'
               ELSE 'ok' END AS status
FROM rates
