-- uses: incident_versions
FROM incident_versions
QUALIFY row_number() OVER (PARTITION BY unique_key
                           ORDER BY updated_on DESC, revision_id DESC NULLS LAST) = 1
