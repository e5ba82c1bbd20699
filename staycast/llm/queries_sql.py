"""DuckDB equivalents of the corpus queries that can be expressed in SQL, over the same tables."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

QUALITY_VERDICTS = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
               [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, words[place:place + 4]) AS occurrences
        FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS place FROM split)),
    repeats AS (
        SELECT doc_id, count(DISTINCT word) AS n_repeat_words
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM windows WHERE occurrences > 1)
        GROUP BY doc_id),
    counts AS (
        SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
               length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(n_repeat_words, 0) AS n_repeat_words,
               len(regexp_extract_all(body, '[A-Z]')) AS capitals,
               len(regexp_extract_all(body, '[a-z]')) AS small_letters,
               len([word FOR word IN words IF regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')]) AS lettered_words
        FROM split LEFT JOIN repeats USING (doc_id))
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           NOT (base_failed OR 2 * n_dup_lines > n_lines OR 4 * n_symbols > n_words
                OR capitals > 4 * small_letters + word_chars // 4 OR 2 * lettered_words < n_words
                OR 2 * word_chars < 3 * n_words OR word_chars > 30 * n_words) AS kept
    FROM counts"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM split WHERE len(words) > 0)),
    sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT one.doc_id AS one, other.doc_id AS other
        FROM sized one JOIN sized other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
        HAVING 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) LEFT JOIN sizes USING (doc_id)"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id,
               payload_bytes >= 1000 AND page_id < last_id AS is_revisit
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, last_id, NULL) AS refers_to
    FROM payloads"""

_TERMS_EXPR = (
    r"unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
    r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"
)

BENCHMARK_MATCHES = f"""
    WITH terms AS (SELECT doc_id, {_TERMS_EXPR} AS term FROM documents),
    counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
    lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
    corpus AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths),
    norms AS (SELECT doc_id, 50 + (50 * n * n_docs) // n_terms AS m FROM lengths, corpus),
    weights AS (
        SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
        FROM counts, corpus GROUP BY term, n_docs),
    scores AS (
        SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
        FROM (SELECT DISTINCT item_id, {_TERMS_EXPR} AS term FROM benchmark)
        JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
        GROUP BY ALL)
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 50"""
