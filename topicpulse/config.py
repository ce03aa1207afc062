"""Topic configuration and the engine's fixed conventions.

Topics, keywords, thresholds and board sizes live in a small ``topic_config`` table, so
one job serves any number of topics: ``category`` is a grouping column, never a code path.
The table is read once per job into a :class:`Topics` value and turned into literal
column expressions (routing predicates, per-topic k and thresholds), which Catalyst folds
into the plan; no data-sized table ever passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Local clock of the post timestamps' labels: UTC+2 (Italian summer time).
LOCAL_OFFSET = "+02:00"

# Slot order of four-topic vectors in the stored minute documents.
VECTOR_TOPICS = ("Sport", "Fashion", "Musica", "Fitness")


@dataclass(frozen=True)
class Topic:
    category: str
    position: int
    keywords: tuple[str, ...]
    min_followers: int
    min_rate: float
    top_words: int
    top_authors: int
    top_hashtags: int


@dataclass(frozen=True)
class Topics:
    items: tuple[Topic, ...]

    @classmethod
    def from_table(cls, config: DataFrame) -> "Topics":
        rows = config.collect()  # written by people: a row for each topic
        items = sorted(
            (Topic(r["category"], int(r["position"]), tuple(k.lower() for k in (r["keywords"] or []) if k),
                   int(r["min_followers"]), float(r["min_rate"]), int(r["top_words"]),
                   int(r["top_authors"]), int(r["top_hashtags"])) for r in rows),
            key=lambda t: (t.position, t.category))
        return cls(tuple(items))

    def with_keywords(self, added: Mapping[str, Iterable[str]]) -> "Topics":
        """The same topics with further keywords, by category."""
        return Topics(tuple(replace(t, keywords=(*t.keywords, *(k.lower() for k in added.get(t.category, ()) if k))) for t in self.items))

    @property
    def names(self) -> list[str]:
        return [t.category for t in self.items]

    def per_topic(self, attr: str, category: Column | str = "category", default=None) -> Column:
        """A literal CASE expression giving each topic's ``attr`` for the row's category."""
        cat = F.col(category) if isinstance(category, str) else category
        expr = None
        for t in self.items:
            value = F.lit(getattr(t, attr))
            expr = F.when(cat == t.category, value) if expr is None else expr.when(cat == t.category, value)
        if expr is None:
            return F.lit(default)
        return expr.otherwise(F.lit(default))

    def per_topic_value(self, attr: str, category: str):
        for t in self.items:
            if t.category == category:
                return getattr(t, attr)
        return None

    def max_of(self, attr: str) -> int:
        return max((getattr(t, attr) for t in self.items), default=0)

    def as_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(t.category, t.position, list(t.keywords), t.min_followers, t.min_rate,
              t.top_words, t.top_authors, t.top_hashtags) for t in self.items],
            "category string, position int, keywords array<string>, min_followers bigint, "
            "min_rate double, top_words int, top_authors int, top_hashtags int")
