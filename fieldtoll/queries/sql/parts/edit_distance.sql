-- DuckDB counts bytes, so each character is first spelt as one byte: its rank among those in use.
[levenshtein(
    array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split({value}[1], '')], ''),
    array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split({value}[2], '')], ''))
 FOR alphabet IN [list_distinct(string_split({value}[1] || {value}[2], ''))]][1]
