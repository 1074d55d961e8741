"""Reference SQL for the queries that can be expressed in DuckDB."""

from tabwright.llm.quality_rules import RULE_BITS, RULES, STANDARD_POLICY


def _failure_count_sql(rule_names: frozenset[str]) -> str:
    return " + ".join(f"({RULES[name]})::INT" for name in sorted(rule_names))


RULE_VERDICTS_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body,
               regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
        FROM placed),
    repeated AS (
        SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS words FROM repeated, range(5) AS steps(step) GROUP BY doc_id),
    commonest AS (SELECT doc_id, max(n) AS words FROM (SELECT doc_id, count(*) AS n FROM placed GROUP BY doc_id, word)
                  GROUP BY doc_id),
    measured AS (
        SELECT doc_id, len(texts.words) AS n_words,
               length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
               length(regexp_replace(body, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) AS n_letters,
               length(regexp_replace(body, '[^A-Z]', '', 'g')) AS n_capitals,
               length(regexp_replace(body, '[^0-9]', '', 'g')) AS n_digits,
               length(regexp_replace(body, '[^!]', '', 'g')) AS n_exclamations,
               length(regexp_replace(body, '[^.,;:?]', '', 'g')) AS n_stops,
               len([word FOR word IN texts.words IF regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')]) AS n_lettered_words,
               len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(covered.words, 0) AS n_repeat_words, coalesce(commonest.words, 0) AS n_top_word
        FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN commonest USING (doc_id))
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           {_failure_count_sql(STANDARD_POLICY.hard)} = 0 AND {_failure_count_sql(STANDARD_POLICY.soft)} <= {STANDARD_POLICY.tolerated} AS kept,
           ({" + ".join(f"({RULES[name]})::INT * {bit}" for name, bit in RULE_BITS.items())})::BIGINT AS failure_bits,
           '{STANDARD_POLICY.version}' AS policy
    FROM measured"""

URL_VERDICTS_SQL = """
    WITH rules (rule_host, rule_path, listed) AS (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
               ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
    parts AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(listed, 'allow') AS verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
