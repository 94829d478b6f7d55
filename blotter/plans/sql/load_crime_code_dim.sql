-- uses: complete_incidents
SELECT 999 + row_number() OVER (ORDER BY min(unique_key)) AS code_id, fbi_code, primary_type
FROM complete_incidents
GROUP BY fbi_code, primary_type
