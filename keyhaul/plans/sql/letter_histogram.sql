SELECT ch, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(first_name, '(?s).')) AS ch FROM name_source WHERE first_name IS NOT NULL) c
GROUP BY ch
