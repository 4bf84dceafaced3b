-- Whether every quoted field in the column line closes right before a comma or the end.
regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*)?,)+')
