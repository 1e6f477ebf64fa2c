WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
    SELECT doc_id, place, word, lead(word, 1) OVER in_text AS second_word, lead(word, 2) OVER in_text AS third_word
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM triples WHERE third_word IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second_word, third_word) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id),
stop_words AS (
    SELECT unnest(string_split(
        'the of and to a in is that it for was on with as be by at this are from or have '
        || 'der die das und den von zu mit sich des auf für ist im dem nicht ein eine '
        || 'le la les de et un une du en est que qui dans pour pas sur par au avec '
        || 'el los las y del se por con no una su para es al lo', ' ')) AS word),
stopped AS (
    SELECT doc_id, count(*) AS n FROM placed
    WHERE word IN (SELECT unnest([word, upper(word[1]) || word[2:]]) FROM stop_words) GROUP BY doc_id),
counted AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '!')) AS n_exclamations,
        coalesce(stopped.n, 0) AS n_stop_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)$')]) AS n_cut_off_lines
    FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN stopped USING (doc_id))
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    concat_ws(',',
        CASE WHEN n_words < 50 THEN 'length' END,
        CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.1 * n_words THEN 'symbols' END,
        CASE WHEN n_exclamations > 0.3 * n_words THEN 'exclamations' END,
        CASE WHEN n_stop_words < 0.02 * n_words THEN 'stop_words' END,
        CASE WHEN n_repeat_words > 0.5 * n_words THEN 'repeated_words' END,
        CASE WHEN n_dup_lines > 0.7 * n_lines THEN 'repeated_lines' END,
        CASE WHEN n_bullet_lines > 0.9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN n_cut_off_lines > 0.3 * n_lines THEN 'cut_off_lines' END) AS failed_rules,
    failed_rules = '' AS kept
FROM counted
