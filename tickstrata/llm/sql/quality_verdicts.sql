WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
phrases AS (
    SELECT row, start, word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS phrase
    FROM (SELECT row, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    WINDOW later AS (PARTITION BY row ORDER BY start)
),
windows AS (
    SELECT row, start FROM phrases QUALIFY count(phrase) OVER (PARTITION BY row, phrase) > 1
),
repeats AS (
    SELECT row, count(DISTINCT start + step) AS n_repeat_words
    FROM windows, range(3) AS steps(step)
    GROUP BY row
),
lines AS (
    SELECT row, doc_id, source, content, n_chars, line,
           CASE WHEN regexp_matches(line, '\pL')
                THEN regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g'), '\pN+', '0', 'g')
                ELSE line END AS form
    FROM (SELECT row, doc_id, source, md5(text) AS content, length(text) AS n_chars,
                 unnest(split(text, chr(10))) AS line
          FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
),
verdicts AS (
    SELECT row, len(words) < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * len(words) AS base_failed
    FROM texts LEFT JOIN repeats USING (row)
),
counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, form) AS holders,
           holders > 6
           OR holders > 4 AND holders / count(DISTINCT content) OVER (PARTITION BY source) > 0.01 AS frequent
    FROM lines
),
weighed AS (
    SELECT *, sum(length(line) + 1) FILTER (frequent) OVER (PARTITION BY row) AS shared
    FROM counted JOIN verdicts USING (row)
),
keepers AS (
    SELECT source, form,
           first(content ORDER BY shared DESC, doc_id NULLS LAST) FILTER (NOT base_failed) AS keeper
    FROM weighed
    WHERE frequent AND shared > n_chars / 2
    GROUP BY source, form, holders
    HAVING count(DISTINCT content) > greatest(4, holders / 2)
),
judged AS (
    SELECT row, line, frequent AND content IS DISTINCT FROM keeper AS removed
    FROM counted LEFT JOIN keepers
      ON counted.source IS NOT DISTINCT FROM keepers.source AND counted.form = keepers.form
),
line_counts AS (
    SELECT row, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed,
           coalesce(sum(length(line) + 1) FILTER (removed), 0) AS chars
    FROM judged
    GROUP BY row
),
measured AS (
    SELECT doc_id, base_failed, length(text) AS n_chars, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(n_removed, 0) AS n_lines_removed,
           least(coalesce(chars, 0), length(text))::BIGINT AS lost
    FROM texts JOIN verdicts USING (row) LEFT JOIN repeats USING (row) LEFT JOIN line_counts USING (row)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND (lost = 0 OR n_chars - lost >= greatest(100, 0.3::DOUBLE * n_chars)) AS kept,
       n_lines_removed, lost AS n_chars_removed
FROM measured
