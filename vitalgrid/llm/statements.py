"""DuckDB SQL equivalents of the quality filter and line deduplication jobs, over a `documents` view."""

QUALITY_FILTER_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word,
           lead(word, 1) OVER onward AS second_word, lead(word, 2) OVER onward AS third_word
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE third_word IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second_word, third_word) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT (base_failed
            OR 2 * n_dup_lines > len(lines)
            OR 25 * n_symbols > length(body)
            OR 3 * len(regexp_extract_all(body, '\p{Lu}')) > length(body)
            OR 3 * len(regexp_extract_all(body, '[0-9]')) > length(body)
            OR word_chars > 15 * n_words) AS kept
FROM texts LEFT JOIN covered USING (doc_id)
"""

DEDUPLICATE_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INTEGER AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM lines WHERE bare != ''
), runs AS (
    SELECT doc_id, number, list(bare) OVER three AS wording, list(number) OVER three AS numbers
    FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT doc_id, numbers FROM runs WHERE len(numbers) = 3
    QUALIFY row_number() OVER (PARTITION BY wording ORDER BY doc_id, number) > 1
), in_runs AS (
    SELECT doc_id, count(DISTINCT number) AS n
    FROM (SELECT doc_id, unnest(numbers) AS number FROM later)
    GROUP BY doc_id
), removed AS (
    SELECT doc_id, number, true AS is_gone FROM filled
    QUALIFY row_number() OVER (PARTITION BY bare ORDER BY doc_id, number) > 1
), rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_gone IS NULL), '') AS text,
           list(number ORDER BY number) FILTER (is_gone) AS gone
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text,
       coalesce(len(gone), 0)::INTEGER AS n_removed_lines, coalesce(gone, []) AS removed_lines,
       coalesce(in_runs.n, 0)::INTEGER AS n_run_lines
FROM documents LEFT JOIN rebuilt USING (doc_id) LEFT JOIN in_runs USING (doc_id)
"""
