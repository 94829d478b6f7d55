-- uses: complete_incidents
SELECT column_name, spelling, count(*) AS incident_count,
       first(spelling) OVER same_text AS usual_spelling,
       first(count(*)) OVER same_text AS usual_count
FROM complete_incidents
UNPIVOT (spelling FOR column_name IN (fbi_code, primary_type, location_description, block))
GROUP BY column_name, spelling
WINDOW same_text AS (PARTITION BY column_name,
                                  upper(trim(regexp_replace(spelling, '\s+', ' ', 'g'), ' '))
                     ORDER BY count(*) DESC, spelling)
QUALIFY spelling <> usual_spelling
