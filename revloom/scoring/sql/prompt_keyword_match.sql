SELECT query_id, len(keywords)::INT AS keyword_count, len(matched)::INT AS matched_count,
       keyword_count > 0 AND 5 * matched_count >= 2 * keyword_count AS passed,
       len(list_filter(keywords, lambda word: NOT list_contains(stop_words, word)))::INT AS content_keyword_count,
       len(list_filter(matched, lambda word: NOT list_contains(stop_words, word)))::INT AS content_matched_count,
       content_keyword_count > 0 AND 5 * content_matched_count >= 2 * content_keyword_count AS content_passed
FROM (
    SELECT *, ['SHOW', 'FIND', 'LIST', 'GIVE', 'SELECT', 'WITH', 'THAT', 'WHICH', 'COUNT', 'TOTAL', 'FROM', 'WHERE',
               'INTO', 'EACH', 'ABOUT', 'MANY', 'HAVE'] AS stop_words
    FROM {{scoring/evidence}}
)
