"""Shared fragments of the SQL statements that state job results (DuckDB dialect)."""

# Counter strings: trimmed, digits only, else null.
def parse_counter_sql(col: str) -> str:
    t = f"trim({col}, ' \t\n\r\x0b\x0c')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


NEWEST_OBSERVATION_CTE = f"""
obs AS (
  SELECT id_tweet, lower(screen_name) AS author_key, observed_ts,
         {parse_counter_sql('replies_count')} AS replies,
         {parse_counter_sql('retweets_count')} AS retweets,
         {parse_counter_sql('likes_count')} AS likes
  FROM interaction_stats),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_tweet, author_key
      ORDER BY observed_ts DESC, likes DESC NULLS LAST, retweets DESC NULLS LAST, replies DESC NULLS LAST) AS rn
    FROM obs) WHERE rn = 1),
refreshed AS (
  SELECT a.* REPLACE (coalesce(n.replies, a.replies_count) AS replies_count,
                      coalesce(n.retweets, a.retweet_count) AS retweet_count,
                      coalesce(n.likes, a.likes_count) AS likes_count)
  FROM post_archive a LEFT JOIN newest n
    ON a.id_tweet = n.id_tweet AND lower(a.screen_name) = n.author_key)
"""

POST_COLUMNS_SQL = ("ingest_ts, created_at_Date, created_at_Time, category, id_tweet, id_Author, screen_name, text, "
                    "followers_count_author, friends_count_author, listed_count_author, favourites_count_author, "
                    "created_at_author, favourites_count, retweet_count, likes_count, replies_count, entities")


def rate_sql(shares: str = "retweet_count") -> str:
    return (f"CASE WHEN followers_count_author <> 0 THEN (coalesce(likes_count, 0) + coalesce(listed_count_author, 0)"
            f" + coalesce({shares}, 0))::DOUBLE / followers_count_author END")


def influencers_sql(source: str, shares: str = "retweet_count") -> str:
    return f"""
SELECT r.category, r.screen_name,
       first(r.followers_count_author ORDER BY r.ingest_ts DESC, r.id_tweet DESC, r.followers_count_author DESC) AS followers,
       round(100 * avg({rate_sql(shares)}), 9) AS engagement_rate,
       count(*) AS posts
FROM {source} r JOIN topic_config c ON r.category = c.category
WHERE r.followers_count_author > c.min_followers
GROUP BY r.category, r.screen_name, c.min_rate
HAVING round(100 * avg({rate_sql(shares)}), 9) > c.min_rate
"""


# Topic messages decoded by DuckDB's JSON functions, with the same validity and typing rules.
def _str(path: str, src: str = "s") -> str:
    return f"CASE WHEN json_type({src}, '{path}') = 'VARCHAR' THEN json_extract_string({src}, '{path}') END"


def _int(path: str, src: str = "s") -> str:
    return (f"CASE WHEN json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract({src}, '{path}') AS BIGINT) END")


_ENTITIES = ("CASE WHEN json_type(s, '$.entities') = 'OBJECT' THEN struct_pack(hashtags := "
             "CASE WHEN json_type(s, '$.entities.hashtags') = 'ARRAY' THEN list_transform("
             "json_extract(s, '$.entities.hashtags[*]'), lambda h: struct_pack(text := " + _str("$.text", "h") + ")) END) END")

MESSAGE_FIELDS_SQL = ",\n".join([
    f"timezone('UTC', try_strptime({_str('$.ingest_ts')}, '%Y-%m-%dT%H:%M:%S.%fZ')) AS ingest_ts",
    f"{_str('$.created_at_Date')} AS created_at_Date", f"{_str('$.created_at_Time')} AS created_at_Time",
    f"{_str('$.category')} AS category", f"{_int('$.id_tweet')} AS id_tweet", f"{_int('$.id_Author')} AS id_Author",
    f"{_str('$.screen_name')} AS screen_name", f"{_str('$.text')} AS text",
    f"{_int('$.followers_count_author')} AS followers_count_author",
    f"{_int('$.friends_count_author')} AS friends_count_author",
    f"{_int('$.listed_count_author')} AS listed_count_author",
    f"{_int('$.favourites_count_author')} AS favourites_count_author",
    f"{_str('$.created_at_author')} AS created_at_author", f"{_int('$.favourites_count')} AS favourites_count",
    f"{_int('$.retweet_count')} AS retweet_count", f"{_int('$.likes_count')} AS likes_count",
    f"{_int('$.replies_count')} AS replies_count", f"{_ENTITIES} AS entities",
])

MESSAGES_CTE = f"""
msgs AS (SELECT topic, "timestamp", value, try(decode(value)) AS s FROM topic_messages),
classified AS (
  SELECT *, CASE WHEN s IS NULL OR NOT coalesce(json_valid(s), false) OR json_type(s) <> 'OBJECT'
                      OR NOT regexp_matches(s, '^\\s*\\{{') THEN 'malformed'
                 WHEN coalesce(json_type(s, '$.text'), '') <> 'VARCHAR' THEN 'no_text' END AS reason
  FROM msgs),
mposts AS (SELECT topic, "timestamp", {MESSAGE_FIELDS_SQL} FROM classified WHERE reason IS NULL)
"""
