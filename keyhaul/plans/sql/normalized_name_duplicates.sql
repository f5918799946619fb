WITH s AS (SELECT first_name, count(*) AS n FROM name_source WHERE first_name IS NOT NULL GROUP BY first_name),
f AS (SELECT first_name, n, lower(regexp_replace(nfc_normalize(first_name), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS norm_name FROM s)
SELECT norm_name, count(*) AS n_spellings, CAST(sum(n) AS BIGINT) AS n_rows FROM f GROUP BY norm_name HAVING count(*) >= 2
