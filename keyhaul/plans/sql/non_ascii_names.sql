SELECT id, CAST(length(regexp_replace(first_name, '[\x{00}-\x{7F}]', '', 'g')) AS INTEGER) AS n_non_ascii,
       CAST(length(first_name) AS INTEGER) AS length
FROM name_source WHERE regexp_matches(first_name, '[^\x{00}-\x{7F}]')
