"""DuckDB SQL equivalents of the reports in ``queries``, for those that can be expressed in SQL."""

#: Operates on hex-encoded text (two characters per byte) and compares all windows exhaustively.
REPEATED_PASSAGES = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), windows AS (
    SELECT doc_id, unnest(list_transform(range(n_bytes - 99), lambda i: {
        'start': i, 'content': md5_number(digits[2 * i + 1 : 2 * i + 200])}), recursive := true)
    FROM texts
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1
), steps AS (
    SELECT *, coalesce(start - lag(start) OVER w > 100, true) AS opens,
        coalesce(lead(start) OVER w - start > 100, true) AS closes
    FROM repeats WINDOW w AS (PARTITION BY doc_id ORDER BY start)
), runs AS (
    SELECT doc_id, list(start ORDER BY start) FILTER (opens) AS starts,
        list(start + 100 ORDER BY start) FILTER (closes) AS ends
    FROM steps GROUP BY doc_id
)
SELECT doc_id, n_bytes,
    coalesce(list_sum(ends) - list_sum(starts), 0)::BIGINT AS n_removed,
    coalesce(len(starts), 0) AS n_spans,
    sha256(unhex(array_to_string(list_transform(
        list_zip(list_prepend(0, coalesce(ends, [])), list_append(coalesce(starts, []), n_bytes)),
        lambda part: digits[2 * part[1] + 1 : 2 * part[2]]), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
"""

#: Computes the ``benchmark_overlap`` columns up to and including ``contaminated``.
BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id::VARCHAR AS item_id, NULL AS doc_id, text FROM benchmark
    UNION ALL SELECT false, NULL, doc_id, text FROM documents
), split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, item_id, doc_id, width, unnest(list_transform(range(len(words) - width + 1), lambda i: {
        'start': i, 'phrase': array_to_string(words[i + 1 : i + width], ' ')}), recursive := true)
    FROM split JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.start, doc.start + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id) WHERE NOT is_item
"""
