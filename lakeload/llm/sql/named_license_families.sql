WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), phrases AS (
    SELECT label, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS step
    FROM (VALUES
        ('gpl', ['gnu', 'general', 'public', 'license']),
        ('apache', ['apache', 'license']),
        ('cc-by', ['cc', 'by']),
        ('mit', ['mit', 'license'])
    ) names(label, words)
), found AS (
    SELECT doc_id, label, place - step AS start
    FROM placed JOIN phrases USING (word)
    GROUP BY doc_id, label, start, size
    HAVING count(*) = size
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
