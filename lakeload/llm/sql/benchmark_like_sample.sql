WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)
), spelled AS (
    SELECT word, list_transform(
        range(8 * strlen(word)), lambda n: get_bit(encode(word)::BIT, xor(n, 7)::INT)::BIGINT
    ) AS bits
    FROM (SELECT DISTINCT word FROM words)
), buckets AS (
    -- CRC-32 bit by bit: its reflected polynomial, and all ones before and after.
    SELECT word, xor(4294967295, list_reduce(
        bits, lambda crc, one: xor(crc >> 1, (xor(crc, one) & 1) * 3988292384), 4294967295
    )) % 10000 AS bucket
    FROM spelled
), features AS (
    SELECT doc_id, bucket FROM words JOIN buckets USING (word)
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1)::DOUBLE * (sum(s) OVER () + 10000) / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))
    )) AS gain
    FROM (SELECT bucket, count(doc_id) AS s, count(*) - s AS t FROM features GROUP BY bucket)
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(avg(gain)), 0)::BIGINT AS weight,
           weight + floor(-1000 * ln(-ln(
               (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
           )))::BIGINT AS score
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored
    WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)
