-- uses: kpi_arrest_rate
SELECT district, percentage_arrested,
       row_number() OVER (ORDER BY percentage_arrested DESC, district) AS position,
       percentage_arrested / nullif(sum(percentage_arrested) OVER (), 0) * 100 AS area_pct,
       'District: ' || district::BIGINT AS label
FROM kpi_arrest_rate
