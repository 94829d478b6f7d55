-- uses: incident_versions
WITH counted AS (
    SELECT *, (withdrawn, case_number, arrest, domestic, description, primary_type, fbi_code,
               location_description, community_area, district, ward, beat, block, latitude,
               longitude, x_coordinate, y_coordinate, occurred_at) AS state
    FROM incident_versions
    QUALIFY row_number() OVER (PARTITION BY unique_key, updated_on
                               ORDER BY revision_id DESC NULLS LAST) = 1
), changes AS (
    FROM counted
    QUALIFY withdrawn
         OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY unique_key ORDER BY updated_on)
)
SELECT unique_key, count(*) FILTER (NOT withdrawn) OVER in_turn AS version_no,
       updated_on AS valid_from, lead(updated_on) OVER in_turn AS valid_to,
       lead(if(withdrawn, 'withdrawal', 'change')) OVER in_turn AS ended_by, revision_id,
       * EXCLUDE (unique_key, updated_on, revision_id, withdrawn, counted_month, state)
FROM changes
WINDOW in_turn AS (PARTITION BY unique_key ORDER BY updated_on)
QUALIFY NOT withdrawn
