"""Click paths: tokens of the cohort day, their time-ordered sequence and counts of
named paths of strictly adjacent tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import KEY
from cohortflow.functions.columns import ntz_micros

# Events and screens that make up click paths.  Screens: home, article, curator page,
# top curators list, newest curators list, curator categories list, discover curators.
PATH_EVENTS = ["$AppViewScreen", "reviewClick", "reviewDetail", "subscribe", "favorite"]
PATH_SCREENS = ["首页", "文章详情页", "买手主页", "优质买手列表页", "最新买手列表页", "买手分类列表页", "发现买手"]

# The six named paths, as token lists.  关注 is the follow action.
PATHS = {
    "path1": ["首页", "文章详情页"],
    "path2": ["首页", "文章详情页", "买手主页"],
    "path3": ["优质买手列表页", "买手主页", "关注"],
    "path4": ["最新买手列表页", "买手主页", "关注"],
    "path5": ["买手分类列表页", "买手主页", "关注"],
    "path6": ["发现买手", "买手主页", "关注"],
}

ORDER = ["event_time", "receive_time", "token"]


def action_tokens(events: DataFrame, cohorts: DataFrame, path_events=None, screens=None) -> DataFrame:
    """One token per qualifying cohort-day event: the action type if set, else
    ``favorite`` for a favourite event, else the screen name."""
    path_events = path_events or PATH_EVENTS
    screens = screens or PATH_SCREENS
    rows = events.filter(F.col("event").isin(path_events) & F.col("screen_name").isin(screens))
    token = F.coalesce(F.col("action_type"),
                       F.when(F.col("event") == "favorite", F.lit("favorite")),
                       F.col("screen_name"))
    keyed = rows.select(F.col("distinct_id").alias("user_id"), F.col("event_date").alias("cohort_date"),
                        "event_time", "receive_time", token.alias("token"))
    return keyed.join(cohorts.select(*KEY), KEY, "left_semi")


def action_sequence(tokens: DataFrame) -> DataFrame:
    """All tokens of a cohort row in time order (event time, arrival time, token)."""
    packed = F.array_sort(F.collect_list(F.struct(*ORDER)))
    return tokens.groupBy(*KEY).agg(F.transform(packed, lambda s: s["token"]).alias("actions"))


def path_steps(paths: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray, list[int]]:
    """The automaton that follows all ``paths`` at once: its tokens, for each token (last: any other) and state the next
    state and the paths completed, and the first state of each path.

    A path has a state for each number of its tokens that may have been seen, and starts afresh once it is complete."""
    tokens = sorted({t for path in paths for t in path})
    firsts = np.cumsum([0, *map(len, paths)]).tolist()
    ends = np.zeros((len(tokens) + 1, firsts[-1]), np.int32)
    counts = np.zeros(ends.shape, np.int64)
    for first, path in zip(firsts, paths):
        for seen in range(len(path)):
            for row, token in enumerate([*tokens, None]):
                trail = [*path[:seen], token]
                now = max(n for n in range(len(trail) + 1) if trail[len(trail) - n:] == path[:n])
                ends[row, first + seen] = first + now % len(path)
                counts[row, first + seen] = now == len(path)
    return tokens, ends, counts, firsts[:-1]


def combine_runs(begins: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each run of rows, a run starting where ``begins`` is set.  A row maps every state to the state after
    it and the paths completed on the way, so two neighbours make one, in any order."""
    run = np.cumsum(begins)
    while True:
        second = (np.arange(len(run)) - np.searchsorted(run, run)) % 2 == 1
        if not second.any():
            return ends, counts
        after = np.flatnonzero(second)
        between = ends[after - 1]
        counts[after - 1] += np.take_along_axis(counts[after], between, 1)
        ends[after - 1] = np.take_along_axis(ends[after], between, 1)
        run, ends, counts = run[~second], ends[~second], counts[~second]


def path_counts(cohorts: DataFrame, tokens: DataFrame, paths: dict | None = None,
                bucket_seconds: int = 600) -> DataFrame:
    """Non-overlapping left-to-right occurrences of each path as strictly adjacent
    tokens; null for a cohort row without tokens.

    A day is cut into buckets of time, and each piece of a bucket becomes one row that says what it does to a path
    begun before it.  These rows are then followed in order, so the tokens of a very long day are never in one place.
    """
    paths = paths or PATHS
    known, ends, counts, firsts = path_steps(list(paths.values()))
    names = ["user_id", "cohort_date", "bucket"]

    def pieces(batches):
        piece = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            begins = np.zeros(batch.num_rows, bool)
            begins[0] = True
            for name in names:
                column = batch.column(name)
                begins[1:] |= pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy(zero_copy_only=False)
            token = pc.fill_null(pc.index_in(batch.column("token"), pa.array(known, pa.string())), len(known)).to_numpy(zero_copy_only=False)
            after, found = combine_runs(begins, ends[token], counts[token])
            rows = batch.select(names).filter(pa.array(begins))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(range(piece, piece + len(after)), pa.int64()), pa.array(list(after), pa.list_(pa.int32())),
                 pa.array(list(found), pa.list_(pa.int64()))], [*names, "piece", "ends", "counts"])
            piece += len(after)

    bucket = F.coalesce(F.floor(ntz_micros("event_time") / F.lit(bucket_seconds * 1_000_000)), F.lit(-1 << 62)).cast("long")
    rows = tokens.select(*KEY, *ORDER, bucket.alias("bucket")).repartition(*names).sortWithinPartitions(*names, *ORDER).select(*names, "token")
    done = rows.mapInArrow(pieces, "user_id string, cohort_date date, bucket long, piece long, ends array<int>, counts array<long>")
    done = done.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("bucket", "piece", "ends", "counts"))).alias("pieces"))
    start = F.struct(F.array(*map(F.lit, firsts)).alias("at"), F.array(*[F.lit(0).cast("long")] * len(firsts)).alias("n"))

    def follow(so_far, piece):
        return F.struct(F.transform(so_far["at"], lambda at: piece["ends"][at]).alias("at"),
                        F.zip_with(so_far["n"], so_far["at"], lambda n, at: n + piece["counts"][at]).alias("n"))

    done = done.select(*KEY, F.aggregate("pieces", start, follow, lambda end: end["n"]).alias("n"))
    return cohorts.select(*KEY).join(done, KEY, "left").select(*KEY, *[F.col("n")[i].alias(name) for i, name in enumerate(paths)])


def first_day_funnel(cohorts: DataFrame, tokens: DataFrame, counts: DataFrame) -> DataFrame:
    """Per cohort day: cohort users, those with tokens, and those on path1, path2 or any
    of the follow paths path3 to path6."""
    with_tokens = tokens.select(*KEY).distinct().withColumn("_tok", F.lit(1))
    rows = cohorts.select(*KEY).join(with_tokens, KEY, "left").join(counts, KEY, "left")
    def c(n):
        return F.coalesce(F.col(n), F.lit(0))
    follow = (c("path3") >= 1) | (c("path4") >= 1) | (c("path5") >= 1) | (c("path6") >= 1)
    return (rows.groupBy("cohort_date")
            .agg(F.count(F.lit(1)).alias("cohort_users"), F.count("_tok").alias("with_tokens"),
                 F.count_if(c("path1") >= 1).alias("with_path1"),
                 F.count_if(c("path2") >= 1).alias("with_path2"),
                 F.count_if(follow).alias("with_follow_path")))
