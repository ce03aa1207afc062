"""Word statistics of posts: tokens, stop words, counts, pairs, vocabulary.

Words are the tokens of the cleaned text (see ``functions.text``) that are not stop
words. Stop words are removed with an anti-join against the stop-word table, broadcast
when its size is checked to be small; repeats of a word within a post all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.config import Topics
from topicpulse.functions.text import tokenize, word_array
from topicpulse.operators.ranking import bounded_broadcast, bounded_values, top_k
from topicpulse.session import ensure_checkpoint_dir

# Stop-word lists are small; beyond this many rows the anti-join shuffles instead.
STOP_WORDS_BROADCAST_ROWS = 1_000_000
# Largest stop list inlined as a literal array in per-post array expressions.
STOP_WORDS_INLINE_ROWS = 100_000

POST_KEYS = ["category", "id_tweet"]


def post_tokens(posts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    return tokenize(posts, keys or POST_KEYS)


def remove_stopwords(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokens whose word is not a stop word (whole-token match; a word listed twice acts once)."""
    stop = bounded_broadcast(stop_words.select("word").where(F.col("word").isNotNull()), STOP_WORDS_BROADCAST_ROWS)
    return tokens.join(stop, "word", "left_anti").select(*tokens.columns)


def words(posts: DataFrame, stop_words: DataFrame, keys: list[str] | None = None) -> DataFrame:
    return remove_stopwords(post_tokens(posts, keys), stop_words)


def word_counts(words_df: DataFrame, by: list[str]) -> DataFrame:
    return words_df.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def rank_words(counts: DataFrame, by: list[str], k_max: int, k: Column | None = None) -> DataFrame:
    """Words by count descending, ties by word (code-point order)."""
    return top_k(counts, by, [F.desc("count"), F.asc("word")], k_max, k)


def distinct_word_arrays(posts: DataFrame, stop_words: DataFrame, keys: list[str]) -> DataFrame:
    """Per post row, its sorted set of non-stop words (``words``).

    A stop list of checked small size is inlined as a literal array; a larger one is joined
    to the exploded words, which are then regrouped per row (rows are pinned by a checkpoint
    so that their ids stay stable). Both ways keep rows without words.
    """
    stop = bounded_values(stop_words.where(F.col("word").isNotNull()).distinct(), "word", STOP_WORDS_INLINE_ROWS)
    arr = F.array_distinct(word_array(F.col("text")))
    if stop is not None:
        if stop:
            arr = F.array_except(arr, F.array(*[F.lit(w) for w in stop]))
        return posts.select(*keys, F.array_sort(arr).alias("words"))
    ensure_checkpoint_dir(posts.sparkSession)
    rows = posts.select(*keys, arr.alias("all_words")).withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    kept = rows.select("row_id", F.explode("all_words").alias("word")).join(stop_words.select("word"), "word", "left_anti") \
        .groupBy("row_id").agg(F.array_sort(F.collect_list("word")).alias("words"))
    none = F.when(F.col("all_words").isNotNull(), F.array().cast("array<string>"))
    return rows.join(kept, "row_id", "left").select(*keys, F.coalesce("words", none).alias("words"))


def word_pairs(arrays: DataFrame, keys: list[str]) -> DataFrame:
    """Every unordered pair of distinct words of each row (word_a < word_b), once per row."""
    arr = F.col("words")
    pairs = F.flatten(F.transform(arr, lambda a, i: F.transform(
        F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("word_a"), b.alias("word_b")))))
    return arrays.where(F.size(arr) > 1).select(*keys, F.inline(pairs))


# Words per topic used to bound the k-th best pair count.
PAIR_CANDIDATE_WORDS = 64


def _member_of(words_list: list[str]):
    return lambda x: x.isin(*words_list)


def _keep_words(allowed: dict[str, list[str]]) -> Column:
    """Per category, the row's words restricted to that category's allowed words (an InSet test)."""
    expr = F.col("words")
    for category, words_list in allowed.items():
        expr = F.when(F.col("category") == category, F.filter(F.col("words"), _member_of(words_list))).otherwise(expr)
    return expr


def _pair_counts(arrays: DataFrame) -> DataFrame:
    return word_pairs(arrays, ["category"]).groupBy("category", "word_a", "word_b").agg(F.count(F.lit(1)).alias("posts"))


def top_word_pairs(arrays: DataFrame, topics: Topics) -> DataFrame:
    """Per category, the top ``top_words`` pairs of distinct words by number of rows holding both.

    Exact, with pruning: the k-th best count among pairs of a topic's most frequent words
    is a lower bound of its true k-th best count, and a pair can only reach that count if
    both its words occur in at least that many rows. Pairs are then formed only among
    such words, instead of among every word of every post.
    """
    k_max = topics.max_of("top_words")
    rows = arrays.where(F.size("words") > 1).withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    single = rows.select("category", "row_id", F.explode("words").alias("word"))
    doc_freq = single.groupBy("category", "word").agg(F.count(F.lit(1)).alias("rows"))
    cands = top_k(doc_freq, ["category"], [F.desc("rows"), F.asc("word")], PAIR_CANDIDATE_WORDS) \
        .groupBy("category").agg(F.collect_list("word").alias("ws")).collect()
    candidate_pairs = _pair_counts(rows.select("category", _keep_words({r["category"]: r["ws"] for r in cands})
                                               .alias("words")))
    ranked = top_k(candidate_pairs, ["category"], [F.desc("posts")], k_max, topics.per_topic("top_words"))
    bounds = {r["category"]: (r["bound"] if r["n"] >= (topics.per_topic_value("top_words", r["category"]) or 0) else 1)
              for r in ranked.groupBy("category").agg(F.min("posts").alias("bound"), F.count(F.lit(1)).alias("n")).collect()}
    bound_expr = F.lit(1)
    for category, bound in bounds.items():
        bound_expr = F.when(F.col("category") == category, F.lit(bound)).otherwise(bound_expr)
    frequent = doc_freq.where(F.col("rows") >= bound_expr).select("category", "word")
    kept = single.join(frequent, ["category", "word"]).groupBy("category", "row_id") \
        .agg(F.array_sort(F.collect_list("word")).alias("words"))  # of one post
    return top_k(_pair_counts(kept), ["category"], [F.desc("posts"), F.asc("word_a"), F.asc("word_b")],
                 k_max, topics.per_topic("top_words"))


def approx_vocabulary(words_df: DataFrame, by: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per group (mergeable partial sketches)."""
    return words_df.groupBy(*by).agg(F.approx_count_distinct("word", rsd).cast("double").alias("words"))


# Items in a sketch of frequent words. Its counts are off by less than a word in 9,000 of the group.
SKETCH_ITEMS = 20_000


def frequent_words(words_df: DataFrame, by: list[str], share: float = 0.01) -> DataFrame:
    """Words that make up about ``share`` of their group's word occurrences or more, with approximate counts.

    Every word of that share is there, and none below nine tenths of it. Each task keeps one sketch of
    bounded size for each group, and only these are shuffled and merged, however many words there are.
    """
    least = 0.95 * share
    top = F.expr(f"approx_top_k(word, {int(1 / least) + 1}, {SKETCH_ITEMS})")
    return words_df.groupBy(*by).agg(top.alias("top"), F.count(F.lit(1)).alias("total")) \
        .select(*by, "total", F.inline("top").alias("word", "count")).where(F.col("count") >= F.col("total") * F.lit(least)) \
        .select(*by, "word", "count")
