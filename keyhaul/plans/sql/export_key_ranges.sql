SELECT id, first_name, CAST(floor((id - (SELECT min(id) FROM name_source)) / 1000000) AS BIGINT) AS bucket
FROM name_source
