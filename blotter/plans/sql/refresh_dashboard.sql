-- uses: kpi_arrest_rate, kpi_vs_temperature, kpi_location_counts
-- uses: kpi_vs_graduation, kpi_vs_unemployment
WITH sheets(kpi, incident_count, measure) AS (
    SELECT 'kpi_arrest_rate', incident_count, percentage_arrested FROM kpi_arrest_rate
    UNION ALL SELECT 'kpi_vs_temperature', incident_count, max_temp FROM kpi_vs_temperature
    UNION ALL SELECT 'kpi_location_counts', incident_count, incident_count FROM kpi_location_counts
    UNION ALL SELECT 'kpi_vs_graduation', incident_count, grad_rate FROM kpi_vs_graduation
    UNION ALL SELECT 'kpi_vs_unemployment', incident_count, unemployment_rate
              FROM kpi_vs_unemployment)
SELECT kpi, count(incident_count) AS row_count,
       coalesce(sum(incident_count), 0)::BIGINT AS incident_total,
       min(measure) AS measure_min, max(measure) AS measure_max
FROM unnest(['kpi_arrest_rate', 'kpi_vs_temperature', 'kpi_location_counts', 'kpi_vs_graduation',
             'kpi_vs_unemployment']) names(kpi)
LEFT JOIN sheets USING (kpi)
GROUP BY ALL
