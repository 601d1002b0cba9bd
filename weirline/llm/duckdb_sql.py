"""DuckDB reference queries for the report outputs that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
_LOWER_WORDS_SQL = _WORDS_SQL.format(
    f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_COMPONENTS_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i + 1:i + {{width}}], ' ') FOR i IN range(greatest(len(words) - {{width}} + 1, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 80 * (x.size + y.size - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
NEAR_DUPLICATE_GROUPS = _COMPONENTS_SQL.format(width=5)
FOUR_WORD_DUPLICATE_GROUPS = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_COMPONENTS_SQL.format(width=4)})"
)

TEXT_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, {_TEXT_SQL} AS text, {_WORDS_SQL.format(_TEXT_SQL)} AS words,
        [line FOR line IN string_split({_TEXT_SQL}, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 7)) AS place,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN generate_series(1, len(words) - 7)]) AS phrase
    FROM split
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + shift) AS repeats FROM repeated, range(8) shifts(shift) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked
"""

INFILLING_DIGESTS = f"""
WITH drawn AS (
    SELECT doc_id, {_TEXT_SQL} AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
        [('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(units[1:low], ''), '') AS head,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:n], ''), '') AS tail,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
