"""Repair of the turn order of conversations, with the cheapest edits and an audit of them.

A sound conversation is a system turn or none, then pairs of a user's and an assistant's turn. Every turn
may be kept (K), given the other role (R) or deleted (D), and empty turns may be inserted (I); the edits'
letters form the audit. Of equally cheap audits the least in ASCII order wins: a dynamic programme over
the turns keeps the best audit for each role that the repaired conversation may end with so far, as
strings that share their beginnings (see ``trails``).

Long conversations are cut into segments. Each segment gives the best edits from any role before it to
any role after it, and a pass over the segments picks the way through them, so that a conversation of any
length is the work of many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.places import batches_of, join_same, numbered, runs
from topicpulse.llm.trails import Trail, precedes

SEGMENT = 2048  # turns
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # costs
WHITE = " \t\n\x0b\x0c\r"
NOTHING = "-"  # the state before any turn
NEXT = {NOTHING: "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SOUND_ENDS = (NOTHING, "a")
SOUND_PAIRS = ("su", "ua", "au")

Best = dict[str, tuple[int, Trail]]


def offer(best: Best, state: str, cost: int, trail: Trail, piece: str) -> bool:
    """Take a way to ``state`` if it is cheaper than the known one, or as cheap and its audit comes first."""
    known = best.get(state)
    if known and known[0] < cost:
        return False
    longer = Trail(trail, piece)
    if known and known[0] == cost and not precedes(longer, known[1]):
        return False
    best[state] = cost, longer
    return True


def with_inserts(best: Best) -> Best:
    """Ways that end with any number of inserted turns."""
    changed = True
    while changed:
        changed = any([offer(best, NEXT[state], cost + INSERT, trail, "I") for state, (cost, trail) in list(best.items())])
    return best


def edit(best: Best, initial: str, unusable: bool, truncated: bool) -> Best:
    """The best ways after one more turn, a role's first letter given. Unusable turns have to go."""
    after: Best = {}
    for state, (cost, trail) in best.items():
        offer(after, state, cost + DELETE, trail, "D")
        if not unusable:
            cost += TRUNCATED * truncated
            if initial == NEXT[state] or (state == NOTHING and initial == "s"):
                offer(after, initial, cost + KEEP, trail, "K")
            offer(after, NEXT[state], cost + REROLE, trail, "R")
    return with_inserts(after)


def segment_edits(turns: list[tuple[str, bool, bool]], starts: Iterable[str]) -> list[dict]:
    """For each role before and after a segment, the cheapest edits of its turns."""
    found = []
    for start in starts:
        best = with_inserts({start: (0, Trail())})
        for turn in turns:
            best = edit(best, *turn)
        found += [{"start": start, "end": end, "cost": cost, "audit": trail.text()} for end, (cost, trail) in best.items()]
    return found


def follow(start: str, audit: str, initials: Iterable[str]) -> tuple[str, list[tuple[int | None, str]]]:
    """The role after a segment's edits, and for each edit the turn it takes from the segment and the role it gives.

    Deleted turns have the role "", kept ones the letter K; inserted turns come from nowhere.
    """
    state, turn, edits, initials = start, 0, [], list(initials)
    for letter in audit:
        if letter == "K":
            state = initials[turn]
        elif letter != "D":
            state = NEXT[state]
        edits.append((None if letter == "I" else turn, {"K": "K", "D": ""}.get(letter) if letter in "KD" else ROLES[state]))
        turn += letter != "I"
    return state, edits


def inspect(turns: DataFrame) -> DataFrame:
    """Every turn's place in its conversation and its first fault, without its text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    end = F.rtrim(text, F.lit(WHITE))
    narrow = turns.select("conv_id", "turn", role.alias("role"), F.sha2(text, 256).alias("digest"),
                          (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("open_end"))
    placed = numbered(narrow, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("digest").asc()])
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("first"))
    repeated = F.col("first").isNull() & ~F.col("blank")
    return join_same(placed, first, ["conv_id", "place"], "left").select(
        "conv_id", "place", "turn", "role", "digest", "blank", repeated.alias("duplicate"),
        (~F.col("blank") & ~repeated & F.col("open_end")).alias("truncated"))


SEGMENT_EDITS = "array<struct<start: string, end: string, cost: long, audit: string>>"
SEGMENTS = f"conv_id long, segment long, initials array<string>, edits {SEGMENT_EDITS}"
EDITS = "array<struct<turn: long, role: string>>"
AUDITS = f"conv_id long, segment long, cost long, illegal long, audit string, edits {EDITS}"


def summarise_segments(faults: DataFrame, segment: int) -> DataFrame:
    """Each segment's role letters and its best edits between any roles."""
    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("initials", pa.list_(pa.string())),
                        ("edits", pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (conversation, number), turns in runs(batches, 2):
                turns = [row[3:] for row in turns]
                yield conversation, number, [t[0] for t in turns], segment_edits(turns, NEXT if number else [NOTHING])

        yield from batches_of(rows(), schema, 64)

    return faults.select("conv_id", F.floor(F.col("place") / segment).alias("segment"), "place", F.substring("role", 1, 1).alias("initial"),
                         (F.col("blank") | F.col("duplicate")).alias("unusable"), "truncated") \
        .repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", "place").mapInArrow(run, SEGMENTS)


def choose_edits(segments: DataFrame) -> DataFrame:
    """The cheapest way through all segments of each conversation, as every segment's part of the audit."""
    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("cost", pa.int64()), ("illegal", pa.int64()), ("audit", pa.string()),
                        ("edits", pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (conversation,), parts in runs(batches, 1):
                best, letters = {NOTHING: (0, Trail())}, []
                for _, _, initials, ways in parts:
                    letters.append("".join(c or "?" for c in initials))
                    after: Best = {}
                    for way in ways:
                        if way["start"] in best:
                            cost, trail = best[way["start"]]
                            offer(after, way["end"], cost + way["cost"], trail, way["audit"])
                    best = after
                final: Best = {}
                for state in SOUND_ENDS:
                    if state in best:
                        offer(final, "", *best[state], "")
                cost, trail = final[""]
                state, before = NOTHING, ""
                for number, (audit, initials) in enumerate(zip(trail.pieces(), letters)):
                    state, edits = follow(state, audit, initials)
                    row = before + initials
                    illegal = sum(row[i:i + 2] not in SOUND_PAIRS for i in range(len(row) - 1))
                    yield (conversation, number, 0 if number else cost, illegal, audit, [{"turn": t, "role": r} for t, r in edits])
                    before = initials[-1]

        yield from batches_of(rows(), schema, 64)

    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(run, AUDITS)


def repair(turns: DataFrame, segment: int = SEGMENT) -> tuple[DataFrame, DataFrame]:
    """Two tables: a report on each conversation, and the repaired turns.

    The report has gaps (turn numbers missing between the least and the greatest), blank, duplicate and
    truncated turns (each counted by its first fault), illegal pairs of neighbouring roles, and the edits'
    cost and audit. The repaired turns are conv_id, segment, step (their order), role and text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns come in order of ``turn``,
    nulls first, then of role and text digest. A null role or text counts as one space. Turns that repeat a
    role and text said before are duplicates. Texts of any length are only read where they lie, until
    the kept ones are returned. A conversation of which nothing can stay has no repaired turns; an empty table
    gives two empty ones.
    """
    faults = inspect(turns).checkpoint()
    audits = choose_edits(summarise_segments(faults, segment)).checkpoint()
    count = lambda c: F.count(F.when(F.col(c), F.lit(1))).alias(c)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    numbers = faults.groupBy("conv_id", "turn").agg(*[F.sum(F.col(c).cast("int")).alias(c) for c in ("blank", "duplicate", "truncated")])
    counts = numbers.groupBy("conv_id").agg(gaps, *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    in_order = F.array_sort(F.collect_list(F.struct("segment", "audit")))
    whole = audits.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                          F.array_join(F.transform(in_order, lambda s: s["audit"]), "").alias("audit"))
    return join_same(counts, whole, ["conv_id"]), _repaired(turns, faults, audits, segment)


def _repaired(turns: DataFrame, faults: DataFrame, audits: DataFrame, segment: int) -> DataFrame:
    steps = audits.select("conv_id", "segment", F.posexplode("edits").alias("step", "edit")).where("edit.role <> ''") \
        .select("conv_id", "segment", "step", F.col("edit.role").alias("new_role"), (F.col("segment") * segment + F.col("edit.turn")).alias("place"))
    inserted = steps.where("place is null").select("conv_id", "segment", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    kept = join_same(steps.where("place is not null"), faults.select("conv_id", "place", "role", "digest"), ["conv_id", "place"])
    # A kept turn is the first with its role and text, so any row that has both gives the text.
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    texts = turns.select("conv_id", role, text).withColumn("digest", F.sha2("text", 256)).dropDuplicates(["conv_id", "role", "digest"])
    kept = join_same(kept, texts, ["conv_id", "role", "digest"]).select(
        "conv_id", "segment", "step", F.when(F.col("new_role") == "K", F.col("role")).otherwise(F.col("new_role")).alias("role"), "text")
    return kept.unionByName(inserted)


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256): the digest of each conversation's ``role:text`` lines, read one by one in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for (conversation,), lines in runs(batches, 1):
                digest = sha256(next(lines)[-1].encode())
                for line in lines:
                    digest.update(b"\n" + line[-1].encode())
                yield conversation, digest.hexdigest()

        yield from batches_of(rows(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))

    return repaired.select("conv_id", "segment", "step", F.concat("role", F.lit(":"), "text")).repartition("conv_id") \
        .sortWithinPartitions("conv_id", "segment", "step").mapInArrow(run, "conv_id long, sha256 string")
