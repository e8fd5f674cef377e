WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM (
        -- DuckDB has no CRC-32, so it is worked out bit by bit.
        SELECT *, xor(list_reduce(
            flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)] FOR digit IN string_split(doc_id::TEXT, '')]),
            lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
            4294967295), 4294967295) % 7 = 2 AS held_out
        FROM documents
    )
),
counts AS (
    SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token
),
totals AS (
    SELECT coalesce(sum(times), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
       sum(log10((coalesce(times, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out, train_tokens
