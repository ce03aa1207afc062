"""SQL fragments for text cleaning, tokens and hashtags (DuckDB dialect)."""

CLEAN_SQL = (r"regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
             r"' ' || lower(text) || ' ', 'https://t[^\n]co/[0-z]*', ' ', 'g'), '@[0-z]*', ' ', 'g'), "
             r"' [0-z] ', ' ', 'g'), '[^\p{L}\p{N}_]', ' ', 'g'), ' {2,}', ' ', 'g')")

TOKENS_CTE = f"""
cleaned AS (SELECT *, list_filter(string_split({CLEAN_SQL}, ' '), lambda x: x <> '') AS toks FROM post_archive),
tokens AS (SELECT category, id_tweet, created_at_Date, ingest_ts,
                  unnest(range(1, len(toks) + 1)) AS position, unnest(toks) AS word
           FROM cleaned WHERE len(toks) > 0),
words AS (SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL))
"""

HASHTAGS_CTE = """
tags AS (SELECT category, id_tweet, ingest_ts, unnest(range(1, len(entities.hashtags) + 1)) AS position,
                unnest(entities.hashtags) AS tag
         FROM post_archive WHERE entities.hashtags IS NOT NULL AND len(entities.hashtags) > 0),
hashtags AS (SELECT category, id_tweet, ingest_ts, position, '#' || lower(tag.text) AS hashtag
             FROM tags WHERE tag.text IS NOT NULL)
"""
