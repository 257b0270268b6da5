SELECT *,
       if(NOT regexp_full_match(state, '[A-Z]{2}'), ['BAD_STATE'], [])
       || if(NOT regexp_full_match(email, '[^ @]+@[^ @]+\.[^ @]+'), ['BAD_EMAIL'], []) AS issues
FROM (
    SELECT party_id, nullif(trim(first_name, ' '), '') AS first_name,
           nullif(trim(last_name, ' '), '') AS last_name,
           nullif(upper(trim(state, ' ')), '') AS state, nullif(trim(email, ' '), '') AS email
    FROM parties
)
