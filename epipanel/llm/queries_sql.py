"""Reference DuckDB SQL for the parts of the query results that can be computed exactly. Never run by the library."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_WORDS_SQL = _WORDS_SQL.format(ASCII_LOWER_SQL.format(_TEXT_SQL))

# Requires a `documents` table with a `held_out` column.
WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest({_LOWER_WORDS_SQL} || [' ']) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token) CROSS JOIN totals
GROUP BY ALL"""

QUALITY_MEASURES = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_TEXT_SQL} AS text, {_WORDS_SQL.format(_TEXT_SQL)} AS words FROM documents),
windows AS (
    SELECT row, start, count(*) OVER (PARTITION BY row, word, second, third) AS times
    FROM (
        SELECT *, lead(word, 1) OVER reading AS second, lead(word, 2) OVER reading AS third
        FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
        WINDOW reading AS (PARTITION BY row ORDER BY start))
    WHERE third IS NOT NULL),
repeats AS (
    SELECT row, count(DISTINCT start + step) AS repeated
    FROM windows, range(3) steps(step) WHERE times > 1 GROUP BY ALL),
lines AS (
    SELECT row, count(*) - count(DISTINCT line) AS again
    FROM (SELECT row, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE len({_WORDS_SQL.format("line")}) > 0 GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(again, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (row) LEFT JOIN lines USING (row)"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER reading, lead(word, 2) OVER reading) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    WINDOW reading AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY start <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) WHERE one <> other GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links ON one = doc_id)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, ruling) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')),
parsed AS (
    SELECT page_id, {ASCII_LOWER_SQL.format("split_part(rest, '/', 1)")} AS host, rest[length(host) + 1:] AS path
    FROM (
        SELECT page_id, if(contains(url, '://'), regexp_split_to_array(url[instr(url, '://') + 3:], '[?#]')[1], '') rest
        FROM pages))
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(ruling, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

# Requires an `occurrences` table with a `word` column.
SPELLING_VARIANTS = """
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences GROUP BY ALL HAVING length(word) >= 6 AND n >= 5),
holes AS MATERIALIZED (
    SELECT word, n, place, word[:place] || word[place + 2:] AS rest
    FROM (SELECT *, unnest(range(length(word))) AS place FROM words)),
near AS (
    SELECT a.word, b.word AS other, b.n FROM holes a JOIN holes b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT a.word, b.word, b.n FROM holes a JOIN words b ON b.word = a.rest
    UNION SELECT b.word, a.word, a.n FROM holes a JOIN words b ON b.word = a.rest),
best AS (
    SELECT word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS most
    FROM near GROUP BY ALL),
forms AS MATERIALIZED (
    SELECT word, if(most >= 5 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(most >= 5 * n, most, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)),
roots(word, root) AS (
    SELECT word, word FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON roots.word = form)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)"""
