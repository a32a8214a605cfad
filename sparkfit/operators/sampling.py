"""Exact-size random samples and row numbering that scale with the table.

``sample_exact`` draws exactly ``min(k, n)`` rows of every group without
replacement. Groups measured small enough are ranked whole by a random key.
Ranking a large group that way would sort it in one task, and a group may hold
a third of the table. For those every row gets a
repeatable uniform key ``u``; a group of ``n`` rows keeps the rows with
``u < t`` where ``t = (k + 8*sqrt(k) + 16) / n`` (about ``k + 8 sqrt(k)`` rows
expected), and only that small pool is ranked. The ``k`` smallest keys of the
pool are the ``k`` smallest of the group unless the pool came out short, which
is checked exactly: a group whose pool holds fewer than ``min(k, n)`` rows is
ranked again over all its rows. The draw is therefore exact, and uniform
because ``u`` is a hash of the row's id.

``index_rows`` numbers the rows of every group ``0..n-1`` in a random order,
again without a per-group sort: rows fall into ``ceil(n / bucket_rows)``
equal-probability buckets, are numbered inside each bucket, and shifted by the
running total of the bucket sizes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.functions.draws import uniform
from sparkfit.operators.joins import DEFAULT_BROADCAST_ROWS, ROWS_PER_TASK, HotKeys, join_per_key, join_with_nulls
from sparkfit.session import checkpointed


@dataclass(frozen=True)
class GroupSizes:
    """Row count of every group, materialized once, with its size summary and its hot groups."""

    table: DataFrame  # group columns, _n (rows), _max_id (largest id)
    groups: int
    largest: int
    hot: HotKeys  # groups larger than one task should take, with their salt counts
    total: int = 0  # rows over all groups


def group_sizes(
    rows: DataFrame, group_cols: list[str], id_col: str, rows_per_task: int = ROWS_PER_TASK
) -> GroupSizes:
    """Count the rows of every group and checkpoint the (small) result."""
    table = checkpointed(
        rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), F.max(id_col).alias("_max_id"))
    )
    is_hot = F.col("_n") > F.lit(rows_per_task)
    summary = table.agg(
        F.count(F.lit(1)).alias("g"), F.max("_n").alias("m"), F.count_if(is_hot).alias("h"),
        F.sum("_n").alias("t"),
    ).first()
    hot = table.where(is_hot).select(
        *group_cols, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias("_salts")
    )
    return GroupSizes(
        table, int(summary["g"]), int(summary["m"] or 0), HotKeys(hot, int(summary["h"])), int(summary["t"] or 0)
    )


def pool_threshold(k: int, n: Column) -> Column:
    """Keep-probability giving about ``k + 8 sqrt(k) + 16`` rows from a group of ``n``."""
    return F.least(F.lit(1.0), F.lit(k + 8.0 * math.sqrt(k) + 16.0) / n.cast("double"))


#: Groups up to this many rows are ranked whole; larger ones go through a small pool first.
DIRECT_RANK_ROWS = 1_000_000


def sample_exact_streams(
    rows: DataFrame,
    group_cols: list[str],
    id_col: str,
    k: int,
    seed,
    streams: list[str],
    sizes: GroupSizes | None = None,
    rank_col: str = "draw_rank",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    direct_rank_rows: int = DIRECT_RANK_ROWS,
) -> dict[str, DataFrame]:
    """Independent exact draws of ``min(k, n)`` rows per group, one per stream.

    Returns, per stream, the drawn rows ranked ``1..`` in draw order in
    ``rank_col``. The draw of a row depends only on ``seed``, the stream and its
    id, so it does not change with partitioning or retries. ``seed`` may be a
    column of ``rows`` (one draw per seed value, with the seed among
    ``group_cols``). When the largest group, as measured, has at most
    ``direct_rank_rows`` rows, each group is ranked whole; otherwise every
    stream is drawn from one pooled pass (see the module notes).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sizes = sizes or group_sizes(rows, group_cols, id_col)
    keys = {s: "_u_" + s for s in streams}
    # Rows sharing an id share a draw; the remaining columns settle such ties the same way every run.
    others = [c for c in rows.columns if c not in group_cols and c != id_col]

    def ranked(side: DataFrame, name: str) -> DataFrame:
        order = Window.partitionBy(*group_cols).orderBy(F.col(name), F.col(id_col), *[F.col(c) for c in others])
        return (
            side.withColumn(rank_col, F.row_number().over(order))
            .where(F.col(rank_col) <= F.lit(k))
            .drop("_t", "_n", *keys.values())
        )

    if sizes.largest <= direct_rank_rows:
        return {
            stream: ranked(rows.withColumn(name, uniform(seed, stream, F.col(id_col))), name)
            for stream, name in keys.items()
        }

    limits = sizes.table.select(*group_cols, "_n", pool_threshold(k, F.col("_n")).alias("_t"))
    keyed = join_per_key(
        rows, limits, group_cols, sizes.groups, hot=sizes.hot, salt_by=F.col(id_col),
        broadcast_rows=broadcast_rows, nulls_match=True,
    )
    # As generated columns the draws are computed once; the filter would otherwise compute them a second time.
    draws = F.struct(*[uniform(seed, stream, F.col(id_col)).alias(name) for stream, name in keys.items()])
    keyed = keyed.select("*", F.inline(F.array(draws)))
    in_any = None
    for name in keys.values():
        cond = F.col(name) < F.col("_t")
        in_any = cond if in_any is None else (in_any | cond)
    pool = checkpointed(keyed.where(in_any))
    wanted = F.least(F.first("_n"), F.lit(k))
    tally = pool.groupBy(*group_cols).agg(
        *[(F.count_if(F.col(n) < F.col("_t")) < wanted).alias(n) for n in keys.values()]
    )
    # A pool short of min(k, n) rows is rare; those groups are drawn again over all their rows.
    # Groups absent from the pool (a pool of 0 rows) are short as well.
    short_counts = tally.agg(
        F.count(F.lit(1)).alias("_groups"), *[F.count_if(F.col(n)).alias(n) for n in keys.values()]
    ).first()
    pooled_groups = short_counts["_groups"]
    out = {}
    for stream, name in keys.items():
        side = pool.where(F.col(name) < F.col("_t"))
        if short_counts[name] or pooled_groups < sizes.groups:
            short = join_with_nulls(limits, tally.where(~F.col(name)), group_cols, "left_anti").select(*group_cols)
            short_groups = short.count()
            rest = join_per_key(
                keyed, short, group_cols, short_groups, how="left_semi",
                hot=sizes.hot, salt_by=F.col(id_col), broadcast_rows=broadcast_rows, nulls_match=True,
            ).where(F.col(name) >= F.col("_t"))
            side = side.unionByName(rest)
        out[stream] = ranked(side, name)
    return out


def sample_exact(
    rows: DataFrame,
    group_cols: list[str],
    id_col: str,
    k: int,
    seed,
    stream: str,
    sizes: GroupSizes | None = None,
    rank_col: str = "draw_rank",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    direct_rank_rows: int = DIRECT_RANK_ROWS,
) -> DataFrame:
    """Exactly ``min(k, n)`` rows per group, without replacement, ranked ``1..`` in draw order."""
    return sample_exact_streams(
        rows, group_cols, id_col, k, seed, [stream], sizes, rank_col, broadcast_rows, direct_rank_rows
    )[stream]


def index_rows(
    rows: DataFrame,
    group_cols: list[str],
    id_col: str,
    seed,
    sizes: GroupSizes,
    bucket_rows: int = 1_000_000,
    pos_col: str = "_pos",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Number the rows of every group ``0..n-1`` in a random order fixed by ``seed``."""
    buckets = sizes.table.select(
        *group_cols, "_n", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(bucket_rows))).alias("_nb")
    )
    h = uniform(seed, "position", F.col(id_col))
    keyed = (
        join_per_key(
            rows, buckets, group_cols, sizes.groups, hot=sizes.hot, salt_by=F.col(id_col),
            broadcast_rows=broadcast_rows,
        )
        .withColumn("_h", h)
        .withColumn("_bucket", F.floor(F.col("_h") * F.col("_nb")).cast("long"))
    )
    counts = keyed.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy("_h", id_col)
    numbered = keyed.withColumn("_rn", F.row_number().over(inside))
    # One offset row per bucket; the bucket count is bounded by rows / bucket_rows.
    bucket_count = max(1, sizes.groups) * max(1, -(-sizes.largest // bucket_rows))
    return join_per_key(
        numbered, offsets, group_cols + ["_bucket"], bucket_count, broadcast_rows=broadcast_rows
    ).select(
        *rows.columns, (F.col("_offset") + F.col("_rn") - F.lit(1)).cast("long").alias(pos_col)
    )


def sample_valid_pairs(
    rows: DataFrame,
    group_cols: list[str],
    id_col: str,
    payload_cols: list[str],
    differ_col: str,
    k: int,
    seed,
    sizes: GroupSizes,
    attempts: int = 8,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``k`` pairs per group, each two rows drawn uniformly with replacement.

    A pair whose ``differ_col`` values are equal is redrawn, both rows anew, up
    to ``attempts`` tries; a candidate whose tries all fail is dropped. All
    tries are drawn up front and the first good one wins. Output: group
    columns, ``model_id`` (1..k), and ``left_<c>`` / ``right_<c>`` for the id
    and every payload column.
    """
    if k < 1 or attempts < 1:
        raise ValueError("k and attempts must be at least 1")
    cols = [id_col] + [c for c in payload_cols if c != id_col]
    indexed = index_rows(rows.select(*group_cols, *cols), group_cols, id_col, seed, sizes,
                         broadcast_rows=broadcast_rows)
    group_key = [F.col(c) for c in group_cols]
    draws = (
        sizes.table.select(*group_cols, "_n")
        .withColumn("model_id", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .withColumn("model_id", F.col("model_id").cast("long"))
        .withColumn("_try", F.explode(F.sequence(F.lit(1), F.lit(attempts))))
        .withColumn(
            "_lpos",
            F.floor(uniform(seed, "left", *group_key, F.col("model_id"), F.col("_try")) * F.col("_n")).cast("long"),
        )
        .withColumn(
            "_rpos",
            F.floor(uniform(seed, "right", *group_key, F.col("model_id"), F.col("_try")) * F.col("_n")).cast("long"),
        )
        .drop("_n")
    )
    n_draws = sizes.groups * k * attempts

    def side(prefix: str, pos: str) -> DataFrame:
        return indexed.select(
            *group_cols, F.col("_pos").alias(pos), *[F.col(c).alias(prefix + c) for c in cols]
        )

    # Each draw matches exactly one indexed row, so both lookups have n_draws rows at most.
    left_rows, right_rows = side("left_", "_lpos"), side("right_", "_rpos")
    if n_draws <= broadcast_rows:
        with_left = left_rows.join(F.broadcast(draws), group_cols + ["_lpos"])
        joined = right_rows.join(F.broadcast(with_left), group_cols + ["_rpos"])
    else:
        # (group, position) is unique, so this shuffle is even however large a group is.
        joined = draws.join(left_rows, group_cols + ["_lpos"]).join(right_rows, group_cols + ["_rpos"])
    pair = F.struct(F.col("_try"), *[F.col("left_" + c) for c in cols], *[F.col("right_" + c) for c in cols])
    good = F.col("left_" + differ_col) != F.col("right_" + differ_col)
    first_good = joined.groupBy(*group_cols, "model_id").agg(F.min(F.when(good, pair)).alias("_pair"))
    return first_good.where(F.col("_pair").isNotNull()).select(
        *group_cols, "model_id",
        *[F.col("_pair.left_" + c).alias("left_" + c) for c in cols],
        *[F.col("_pair.right_" + c).alias("right_" + c) for c in cols],
    )
