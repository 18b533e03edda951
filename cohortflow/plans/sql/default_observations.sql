-- Non-Observation records, and Observations with a default category code.
SELECT ref, resource_type FROM server_records
WHERE resource_type <> 'Observation'
   OR list_has_any(
        coalesce(json_extract_string(body, '$.category[*].coding[*].code'), []),
        ['social-history','vital-signs','imaging','laboratory','survey','exam','procedure','therapy','activity'])
