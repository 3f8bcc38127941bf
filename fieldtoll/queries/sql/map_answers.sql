WITH matches AS $request_matches
SELECT * FROM $map_totals(matches)
