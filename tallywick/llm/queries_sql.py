"""DuckDB SQL equivalents of parts of the corpus queries, over views named after the input tables.

Model scores, random sampling and index searches cannot be expressed in SQL, so each statement
covers only the columns that it selects.
"""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASE_SIGNALS_SQL = rf"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parsed),
windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER eight AS spelled FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8),
repeats AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeats, range(8) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - list_unique(lines)::BIGINT AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parsed LEFT JOIN covered USING (doc_id)"""

MATCHED_URL_RULES_SQL = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL"""

EXACT_DUPLICATE_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, trim(unnest(string_split(text, chr(10))), E' \t\r\f' || chr(11)) AS line
    FROM documents),
ranked AS (
    SELECT doc_id, row_number() OVER (PARTITION BY line ORDER BY doc_id) AS occurrence
    FROM lines WHERE line != '')
SELECT doc_id, count(occurrence) AS n_lines, count(*) FILTER (occurrence > 1) AS n_exact
FROM documents LEFT JOIN ranked USING (doc_id) GROUP BY doc_id"""
