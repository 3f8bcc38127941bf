WITH RECURSIVE spellings AS MATERIALIZED $raw_spellings,
links AS MATERIALIZED (
    SELECT province, a.municipality AS one, b.municipality AS other, b.row_count AS weight
    FROM spellings AS a JOIN spellings AS b USING (province)
    WHERE $edit_distance([a.municipality, b.municipality]) = 1),
reached AS (
    SELECT *, municipality AS relative, row_count AS weight FROM spellings
    UNION
    SELECT r.province, municipality, row_count, other, l.weight
    FROM reached AS r JOIN links AS l ON l.province = r.province AND one = relative)
SELECT province, municipality, row_count,
    first(relative ORDER BY weight DESC, relative) AS usual_name, count(*) AS family_size
FROM reached
GROUP BY ALL
