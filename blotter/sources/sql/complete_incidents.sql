-- uses: period_incidents_without_nan
SELECT *, occurred_at::DATE AS full_date, date_trunc('month', occurred_at)::DATE AS month_start,
       year(occurred_at) AS year
FROM (FROM period_incidents_without_nan WHERE COLUMNS(* EXCLUDE (case_number)) IS NOT NULL)
