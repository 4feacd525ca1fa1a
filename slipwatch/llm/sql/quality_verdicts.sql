WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, i, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
                           || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS phrase
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS i FROM texts)
    WINDOW w AS (PARTITION BY row_no ORDER BY i)
), repeated AS (
    SELECT row_no, i FROM windows QUALIFY count(phrase) OVER (PARTITION BY row_no, phrase) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT i + step) AS covered FROM repeated, range(5) steps(step)
    GROUP BY ALL
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines) AS failed
    FROM texts LEFT JOIN repeats USING (row_no)
), hosts AS (
    SELECT host, count(*) AS n, count_if(failed) AS k, sum(k) OVER () / sum(n) OVER () AS mean
    FROM measured WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT (sum((k - n * mean) ** 2 / nullif(n * mean * (1 - mean), 0)) - (count(*) - 1))
           / nullif(sum(n) - sum(n * n) / sum(n) - (count(*) - 1), 0) AS excess,
           least(greatest(coalesce(excess, 0), 0), 1) AS rho
    FROM hosts
), rates AS (
    SELECT host, if(rho = 0, mean, (k + mean * (1 / rho - 1)) / (n + 1 / rho - 1)) AS rate
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND (rate > 0.5) IS NOT TRUE AS kept,
       host, rate AS host_failure_rate, (rate > 0.5) IS TRUE AS host_blocked
FROM measured LEFT JOIN rates USING (host)
