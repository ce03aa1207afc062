"""Text functions: choice of analysed text, ASCII folding, cleaning, tokens and hashtags.

All are built-in Spark expressions (``translate``, ``regexp_replace``, ``split``,
``posexplode``) so they run inside whole-stage codegen with no Python worker.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters that fold to several characters, and the ellipsis.
MULTI_CHAR_FOLDS = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "…": "..."}
# Unicode blocks of accented Latin letters: Latin-1 Supplement, Extended-A and -B, Extended Additional.
LATIN_BLOCKS = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))
MARKED_LETTER = re.compile("LATIN (SMALL|CAPITAL) LETTER (AE|[A-Z]) WITH ")
COMBINED_MARKS = r"(?<=\p{IsLatin})[\u0300-\u036F]+"


@lru_cache(maxsize=1)
def latin_fold_table() -> tuple[str, str]:
    """Source and target strings for ``translate``: every Latin letter with a mark to the letter without it.

    Unicode names these letters after their base ("o with stroke and acute"); that of æ is folded later.
    """
    src, dst = [], []
    for lo, hi in LATIN_BLOCKS:
        for ch in map(chr, range(lo, hi + 1)):
            named = MARKED_LETTER.match(unicodedata.name(ch, ""))
            if named:
                base = {"AE": "Æ"}.get(named[2], named[2])
                src.append(ch)
                dst.append(base if named[1] == "CAPITAL" else base.lower())
    return "".join(src), "".join(dst)


def fold_to_ascii(col: Column) -> Column:
    """Strip diacritics from Latin letters, whether part of the letter's character or combined with it."""
    src, dst = latin_fold_table()
    out = F.regexp_replace(F.translate(col, src, dst), COMBINED_MARKS, "")
    for ch, rep in MULTI_CHAR_FOLDS.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return out


def selected_text(raw: str = "") -> Column:
    """The analysed text of a raw post: the full text of a long post, else the folded short text."""
    p = f"{raw}." if raw else ""
    return F.when(F.col(f"{p}extended_tweet").isNotNull(), F.col(f"{p}extended_tweet.full_text")) \
        .otherwise(fold_to_ascii(F.col(f"{p}text")))


def select_text(raw: DataFrame) -> DataFrame:
    """One row per raw post with text: ``id`` and its analysed text ``selected``."""
    return raw.where(F.col("text").isNotNull()).select("id", selected_text().alias("selected"))


# Cleaning steps for word counting, applied in this order after lower-casing and padding.
TCO_LINK = r"https://t[^\n]co/[0-z]*"  # shortened links, with any character for the dot; [0-z] is the ASCII range 48-122
MENTION = r"@[0-z]*"                 # mentions, with the same character range
SINGLE_CHAR = r" [0-z] "             # a lone character between spaces (non-overlapping)
NON_WORD = r"[^\p{L}\p{N}_]"         # anything but a Unicode letter, number or underscore
SPACE_RUN = r" {2,}"


def clean_text(col: Column) -> Column:
    """Lower-case, pad, and strip links, mentions, lone characters and punctuation."""
    s = F.concat(F.lit(" "), F.lower(col), F.lit(" "))
    s = F.regexp_replace(s, TCO_LINK, " ")
    s = F.regexp_replace(s, MENTION, " ")
    s = F.regexp_replace(s, SINGLE_CHAR, " ")
    s = F.regexp_replace(s, NON_WORD, " ")
    return F.regexp_replace(s, SPACE_RUN, " ")


def word_array(col: Column) -> Column:
    """The tokens of a text: its cleaned form split on single spaces, empty pieces dropped."""
    return F.array_remove(F.split(clean_text(col), " "), "")


def tokenize(posts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per word occurrence: ``keys``, ``position`` (1-based) and ``word``."""
    return posts.select(*keys, F.posexplode(word_array(F.col(text_col))).alias("pos0", "word")) \
        .select(*keys, (F.col("pos0") + 1).cast("int").alias("position"), "word")


def hashtag_of(text: Column) -> Column:
    return F.concat(F.lit("#"), F.lower(text))


def extract_hashtags(posts: DataFrame, keys: list[str], entities_col: str = "entities") -> DataFrame:
    """One row per hashtag entry with text: ``keys``, ``position`` (1-based) and ``#``+lower(text).

    Only the entities are read; the post text is never parsed for tags.
    """
    return posts.select(*keys, F.posexplode(F.col(f"{entities_col}.hashtags")).alias("pos0", "tag")) \
        .where(F.col("tag.text").isNotNull()) \
        .select(*keys, (F.col("pos0") + 1).cast("int").alias("position"), hashtag_of(F.col("tag.text")).alias("hashtag"))


def hashtag_count(entities_col: str = "entities") -> Column:
    """Number of hashtag entries of a post (repeats included), 0 when absent."""
    return F.coalesce(F.array_size(F.col(f"{entities_col}.hashtags")), F.lit(0)).cast("long")
