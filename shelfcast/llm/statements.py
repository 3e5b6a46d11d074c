"""Reference SQL (DuckDB dialect) for selected corpus queries. Tests compare the query results against it."""

_SPLIT_WORDS_SQL = r"SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents"

REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH split AS ({_SPLIT_WORDS_SQL}),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeated AS (SELECT doc_id, place FROM windows WHERE size = 35 QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BASE_QUALITY_COUNTS_SQL = rf"""
WITH split AS ({_SPLIT_WORDS_SQL}),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE size = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(
        string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda digit:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * digit + 1, 5))::INT + 1]), '') AS payload_digest,
    IF(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""

STRONGEST_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
starts AS (SELECT lang, unnest(list_transform(words, lambda word, place: words[place:place + 4])) AS words FROM split),
totals AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(words, lambda word, size: array_to_string(words[:size], ' '))) AS phrase
        FROM starts)
    GROUP BY lang, phrase HAVING count(*) >= 100),
candidates AS (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE len(words) > 1),
kept AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates own WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND 100 * longer.a >= 100 * own.a
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
weakest AS (
    SELECT kept.lang, kept.phrase, a, head.f AS l, rest.f AS r, n,
        (1000 * a::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM kept JOIN totals USING (lang)
    JOIN counts head ON head.lang = kept.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts rest ON rest.lang = kept.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY kept.lang, kept.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
