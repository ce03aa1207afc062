"""Counter parsing and the per-post engagement rate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_counter(col: Column) -> Column:
    """A scraped counter string as an integer: trimmed, digits only, else null ('1.2K', '')."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[0-9]+$"), trimmed.try_cast("long"))


def engagement_rate(likes: str = "likes_count", listed: str = "listed_count_author",
                    shares: str = "retweet_count", followers: str = "followers_count_author") -> Column:
    """(likes + listed + shares) / followers, a null counter counting 0; null without followers.

    ``listed`` belongs to the author, not the post. ``shares`` is the column in the
    numerator's third place: retweets by default, replies in the replies variant.
    """
    num = (F.coalesce(F.col(likes), F.lit(0)) + F.coalesce(F.col(listed), F.lit(0))
           + F.coalesce(F.col(shares), F.lit(0))).cast("double")
    return F.when(F.col(followers) != 0, num / F.col(followers).cast("double"))
