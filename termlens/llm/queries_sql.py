"""DuckDB reference SQL for some of the queries in `termlens.llm.queries`."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DEDUP_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM (SELECT doc_id, {_LOWER} AS content FROM documents)
    WINDOW copies AS (PARTITION BY content)"""

NEAR_DEDUP_SQL = f"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS words FROM documents),
    sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[i:i + 4], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
        FROM split
    ),
    postings AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT one.doc_id, other.doc_id AS neighbour
        FROM postings one JOIN postings other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.n, other.n
        HAVING 100 * count(*) >= 75 * (one.n + other.n - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM sets
        UNION SELECT neighbour, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY ALL)
        USING (doc_id)"""

SUBSTRING_DEDUP_SQL = f"""
    WITH
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, {_WORD}) AS words FROM documents)
    ),
    windows AS (
        SELECT *, IF(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ),
    judged AS (
        SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_old
        FROM windows
    ),
    covered AS (
        SELECT *, bool_or(is_old) OVER (
            PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
            AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
