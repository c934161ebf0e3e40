list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
    lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell))
