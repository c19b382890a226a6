WITH RECURSIVE forms AS (
    SELECT normal_form, sum(row_count)::BIGINT AS row_count
    FROM spellings
    WHERE column_name = 'product'
    GROUP BY normal_form
),
-- Two forms are neighbours if deleting a character of one gives the other, or if deleting the
-- character at the same place of each gives the same text.
deletions AS (
    SELECT normal_form, place, left(normal_form, place - 1) || substr(normal_form, place + 1) AS rest
    FROM (SELECT normal_form, unnest(range(1, length(normal_form) + 1)) AS place FROM forms)
),
neighbours AS (
    SELECT a.normal_form AS form, b.normal_form AS other
    FROM deletions AS a JOIN deletions AS b USING (place, rest)
    UNION ALL
    SELECT normal_form, rest FROM deletions
    UNION ALL
    SELECT rest, normal_form FROM deletions
),
pointers AS (
    SELECT form, first(other ORDER BY b.row_count DESC, other) AS target
    FROM neighbours
    JOIN forms AS a ON a.normal_form = form
    JOIN forms AS b ON b.normal_form = other
    WHERE b.row_count > a.row_count
    GROUP BY form
),
walks(normal_form, row_count, canonical, hops) AS (
    SELECT normal_form, row_count, normal_form, 0 FROM forms
    UNION ALL
    SELECT normal_form, row_count, target, hops + 1 FROM walks JOIN pointers ON canonical = form
)
SELECT * FROM walks WHERE canonical NOT IN (SELECT form FROM pointers)
