SELECT first_name FROM name_source
