WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
word_windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (
            SELECT doc_id, place FROM word_windows WHERE phrase IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
        )
    )
    GROUP BY doc_id
),
text_lines AS (
    SELECT doc_id, source, text_hash, line, len(words) AS n_words,
        regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (
        SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
        FROM (
            SELECT doc_id, source, md5(text) AS text_hash, unnest(string_split(text, chr(10))) AS line
            FROM texts
        )
    )
    WHERE len(words) > 0
),
hosts AS (
    SELECT source, count(DISTINCT [text]) AS host_documents FROM documents GROUP BY source
),
line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (frequent) AS n_removed_lines,
        sum(n_words) FILTER (frequent) AS n_removed_words
    FROM (
        SELECT l.*, count(DISTINCT text_hash) OVER (PARTITION BY l.source, normalised)
            > CASE WHEN n_words <= 2 AND length(normalised) <= 20
                THEN greatest(5, least(0.005 * host_documents, 100)) ELSE 5 END AS frequent
        FROM text_lines l JOIN hosts h ON l.source IS NOT DISTINCT FROM h.source
    )
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_totals USING (doc_id)
),
judged AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        n_words - n_removed_words < least(n_words, 25)
            OR 100 * (n_words - n_removed_words) < 30 * n_words AS depleted
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, depleted, n_removed_lines, n_removed_words
FROM judged
