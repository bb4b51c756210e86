"""Event-sequence operators over keyed, time-ordered events.

Events are ordered by ``(timestamp, condition number)`` within a key; events that
match no condition are dropped first.  None of these operators puts all events
of one key into a single window partition, because one key (a crawler, a
shared cookie) may hold a large share of all rows:

* :func:`funnel_depth` is time-bounded, so each key is cut into time buckets
  that also carry the last ``window`` seconds of the previous bucket;
* :func:`sequence_count` and :func:`pattern_match` read each hour as a map from
  the pattern position before it to the position after it, then chain the hours;
* :func:`pair_count` counts adjacent pairs inside time buckets and stitches the
  bucket borders with a small per-key window over buckets;
* :func:`sequence_positions` numbers events inside time buckets and adds the
  event counts of earlier buckets.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS_TO_HERE = (Window.unboundedPreceding, Window.currentRow)
# Condition numbers are packed below the epoch second into one sortable long.
_COND_BITS = 20


def step_number(col: str | Column, steps: Sequence[str]) -> Column:
    """1-based number of the first step whose value equals ``col``; NULL when none."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, value in enumerate(steps, start=1):
        expr = F.when(c == value, F.lit(i)) if expr is None else expr.when(c == value, F.lit(i))
    return expr


def funnel_depth(df: DataFrame, keys: list[str], ts: str, step: str, n_steps: int,
                 window_seconds: int, bucket_seconds: int | None = None) -> DataFrame:
    """Deepest funnel step reached per key (windowFunnel semantics).

    A chain starts at any step-1 event; step ``k`` must come after the chain's
    step ``k-1`` event in ``(ts, step)`` order and no later than ``window_seconds``
    after the chain's start, inclusive.  Returns ``keys + [depth]`` for keys with
    at least one step event; callers treat absent keys as depth 0.

    Because a chain spans at most ``window_seconds``, the result for an event
    depends only on events in ``[t - window, t]``.  Each key's events are cut into
    buckets of ``bucket_seconds`` (at least the window); every bucket also holds
    the previous bucket's last ``window`` seconds as context rows.  The running
    maxima below are then exact for the bucket's own rows, and no key ever lands
    whole in one task.
    """
    width = max(int(window_seconds), int(bucket_seconds or 3600), 1)
    t = F.unix_seconds(F.col(ts))
    events = (df.where(F.col(step).isNotNull())
              .select(*keys, t.alias("_t"), F.col(step).cast("int").alias("_s")))
    own = F.floor(F.col("_t") / width).cast("long")
    next_bucket_edge = (own + 1) * width - window_seconds
    events = events.withColumn(
        "_b", F.explode(F.when(F.col("_t") >= next_bucket_edge, F.array(own, own + 1))
                        .otherwise(F.array(own))))
    events = events.withColumn("_own", F.col("_b") == own)

    w = (Window.partitionBy(*keys, "_b").orderBy("_t", "_s").rowsBetween(*_ROWS_TO_HERE))
    # _m{k}: latest start of a chain that reached step k at or before this row.
    cur = events.withColumn("_m1", F.max(F.when(F.col("_s") == 1, F.col("_t"))).over(w))
    depth = F.when(F.col("_s") == 1, F.lit(1)).otherwise(F.lit(0))
    for k in range(2, n_steps + 1):
        prev = F.col(f"_m{k - 1}")
        reached = (F.col("_s") == k) & prev.isNotNull() & (F.col("_t") <= prev + window_seconds)
        cur = cur.withColumn(f"_r{k}", reached)
        if k < n_steps:
            cur = cur.withColumn(f"_m{k}", F.max(F.when(reached, prev)).over(w))
        depth = F.when(F.col(f"_r{k}"), F.lit(k)).otherwise(depth)
    return (cur.where("_own").groupBy(*keys).agg(F.max(depth).cast("int").alias("depth")))


def _order_pos(ts: str, cond: str) -> Column:
    return (F.unix_seconds(F.col(ts)) * (1 << _COND_BITS) + F.col(cond).cast("long"))


# Equal events of one second are counted, then applied as powers of two of their number.
_REPEAT_BITS = 48
_PATTERN = re.compile(r"\(\?(\d+)\)|(\.\*)")


def _pattern_steps(pattern: str) -> tuple[list[int], list[int]]:
    """Condition of each step, and for each step the first one of its unbroken run."""
    if not _PATTERN.search(pattern) or _PATTERN.sub("", pattern):
        raise ValueError(f"not a pattern of (?N) and .*: {pattern!r}")
    conditions, starts, start = [], [], 0
    for number, gap in _PATTERN.findall(pattern):
        if gap:
            start = len(conditions)
        else:
            conditions.append(int(number))
            starts.append(start)
    if not conditions:
        raise ValueError(f"pattern without a step: {pattern!r}")
    return conditions, starts


def _moves(pattern: str, n_conditions: int) -> tuple[int, list[int]]:
    """Number of steps, and where events lead from every position of the pattern.

    The value for (condition, bit, position) is ``matches * steps + new position``
    after 2**bit events of that condition.
    """
    conditions, starts = _pattern_steps(pattern)
    steps, moves = len(conditions), []

    def after(position: int, condition: int) -> int:
        start = starts[position]
        seen = conditions[start:position] + [condition]
        kept = next(k for k in range(len(seen), -1, -1)
                    if conditions[start:start + k] == seen[len(seen) - k:])
        return start + kept  # equal to ``steps`` for a match: one match, position 0

    for condition in range(1, n_conditions + 1):
        move = [after(position, condition) for position in range(steps)]
        for _ in range(_REPEAT_BITS):
            moves += move
            move = [m - m % steps + move[m % steps] for m in move]
    return steps, moves


def sequence_count(df: DataFrame, keys: list[str], ts: str, cond: str, patterns: Sequence[str],
                   bucket_seconds: int = 3600) -> DataFrame:
    """Per key and pattern, the largest number of occurrences that don't overlap.

    In a pattern, ``(?N)`` is one event of condition ``N`` (from 1) and ``.*`` any
    events or none; steps without ``.*`` between them follow each other directly.
    Events without a condition are ignored.  Returns ``keys + [pattern, matches]``
    for every key of ``df``.

    The input is read once.  Equal events of a second are counted first, so one
    bucket holds at most a few entries per second however many events it has.
    """
    top = 1 + max(max(_pattern_steps(p)[0]) for p in patterns)  # stands for all higher conditions too
    visible = F.col(cond).isNotNull()
    events = df.select(*keys, F.when(visible, F.unix_seconds(F.col(ts))).alias("_t"),
                       F.least(F.col(cond).cast("int"), F.lit(top)).alias("_c"))
    counted = events.groupBy(*keys, "_t", "_c").agg(F.count(F.lit(1)).alias("_n"))
    bits = F.when(F.col("_n") == 1, F.array(F.lit(0))).otherwise(F.filter(
        F.sequence(F.lit(0), F.lit(_REPEAT_BITS - 1)),
        lambda bit: F.call_function("getbit", F.col("_n"), bit) == 1))
    entry = F.when(F.col("_c").isNotNull(), F.struct(
        "_t", ((F.col("_c") - 1) * _REPEAT_BITS + F.col("_bit")).alias("kind")))
    hours = (counted.withColumn("_bit", F.explode(bits))
             .groupBy(*keys, F.floor(F.col("_t") / bucket_seconds).alias("_b"))
             .agg(F.array_sort(F.collect_list(entry)).alias("_e")))

    def through_hour(steps: int, moves: list[int]) -> Column:
        table = F.split(F.lit(",".join(map(str, moves))), ",").cast("array<bigint>")
        start = F.sequence(F.lit(0).cast("long"), F.lit(steps - 1).cast("long"))
        return F.aggregate("_e", start, lambda at, e: F.transform(
            at, lambda a: a - a % steps + F.get(table, (e["kind"] * steps + a % steps).cast("int"))))

    compiled = [_moves(p, top) for p in patterns]
    chained = (hours.select(*keys, "_b", *[through_hour(*c).alias(f"_p{i}") for i, c in enumerate(compiled)])
               .groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
                   "_b", *[f"_p{i}" for i in range(len(patterns))]))).alias("_hours")))

    def matches(i: int, steps: int) -> Column:
        end = F.aggregate("_hours", F.lit(0).cast("long"), lambda a, hour: (
            a - a % steps + F.get(hour[f"_p{i}"], (a % steps).cast("int"))))
        return F.floor(end / steps).cast("long")

    return chained.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(p).alias("pattern"), matches(i, compiled[i][0]).alias("matches"))
        for i, p in enumerate(patterns)])))


def pattern_match(df: DataFrame, keys: list[str], ts: str, cond: str,
                  pattern: Sequence[int]) -> DataFrame:
    """Keys whose visible events contain ``pattern``, a list of condition numbers, as an
    ordered subsequence with any events between its steps."""
    found = sequence_count(df.where(F.col(cond).isNotNull()), keys, ts, cond, [".*".join(f"(?{c})" for c in pattern)])
    return found.where(F.col("matches") > 0).select(*keys)


def pair_count(df: DataFrame, keys: list[str], ts: str, cond: str, first: int, second: int,
               bucket_seconds: int = 3600) -> DataFrame:
    """Per key, the number of places where a ``first`` event is directly followed
    by a ``second`` event among visible events (sequenceCount of ``(?a)(?b)``).

    Returns ``keys + [pairs]`` for keys with visible events.  Adjacent pairs are
    found inside time buckets; a pair across a bucket border is the last event
    of one non-empty bucket and the first of the next.
    """
    events = (df.where(F.col(cond).isNotNull())
              .select(*keys, F.col(cond).cast("int").alias("_c"), _order_pos(ts, cond).alias("_p"),
                      F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds).cast("long").alias("_b")))
    w = Window.partitionBy(*keys, "_b").orderBy("_p")
    inner = events.withColumn(
        "_pair", F.coalesce(((F.col("_c") == first) & (F.lead("_c").over(w) == second)).cast("long"),
                            F.lit(0)))
    per_bucket = inner.groupBy(*keys, "_b").agg(
        F.sum("_pair").alias("_inner"),
        F.min(F.struct("_p", "_c")).getField("_c").alias("_head"),
        F.max(F.struct("_p", "_c")).getField("_c").alias("_tail"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    stitched = per_bucket.withColumn(
        "_cross", ((F.lag("_tail").over(wb) == first) & (F.col("_head") == second)).cast("long"))
    return stitched.groupBy(*keys).agg(
        (F.sum("_inner") + F.sum(F.coalesce("_cross", F.lit(0)))).cast("long").alias("pairs"))


def sequence_positions(df: DataFrame, keys: list[str], ts: str, tiebreak: list[str],
                       bucket_seconds: int = 3600) -> DataFrame:
    """Add each event's 1-based position, its key's event count and the next
    event's timestamp (NULL for the last), ordered by ``ts`` then ``tiebreak``.

    Positions are numbered inside ``(key, time bucket)`` partitions and offset
    by the event counts of the key's earlier buckets, so a long sequence is
    spread over many tasks.
    """
    b = F.floor(F.unix_seconds(F.col(ts)) / bucket_seconds).cast("long")
    rows = df.withColumn("_b", b)
    per_bucket = rows.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min(ts).alias("_first_ts"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    per_bucket = (per_bucket
                  .withColumn("_offset", F.coalesce(
                      F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .withColumn("_next_first", F.lead("_first_ts").over(wb))
                  .withColumn("events_count", F.sum("_n").over(Window.partitionBy(*keys)))
                  .drop("_n", "_first_ts"))
    joined = rows.join(per_bucket, [*keys, "_b"])
    w = Window.partitionBy(*keys, "_b").orderBy(ts, *tiebreak)
    return (joined
            .withColumn("eventnumber", (F.row_number().over(w) + F.col("_offset")).cast("int"))
            .withColumn("next_ts", F.coalesce(F.lead(ts).over(w), F.col("_next_first")))
            .drop("_b", "_offset", "_next_first"))
