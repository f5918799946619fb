WITH s AS (SELECT id, regexp_extract_all(first_name, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS w FROM name_source WHERE first_name IS NOT NULL)
SELECT id, CAST(g.i AS INTEGER) AS word_no, s.w[g.i] AS word
FROM s, LATERAL (SELECT unnest(generate_series(1, len(s.w))) AS i) g
