SELECT id, first_name FROM name_source WHERE id >= 1000 AND id < 200000
