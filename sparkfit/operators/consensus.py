"""Random sample consensus (RANSAC) as one distributed plan per fit.

A search draws candidate pairs of rows, builds one model from each pair,
scores every model against every row of its group and keeps the lowest score.

* Sampling touches only a few hundred rows per group (``sampling``).
* Models are at most ``k`` per group. They are broadcast when their measured
  count allows it; otherwise rows and models are shuffled on the group plus a
  salt of the row id, so a group holding a third of the table is spread over
  many tasks.
* Scoring joins each row to packs of models, not to single ones, and feeds the
  join straight into a partial aggregate with one sum per model of a pack: the
  ``rows x k`` losses are never stored or shuffled, only ``k`` partial sums per
  group and task are.
* When there are too many models to broadcast, or very many losses, the rows and
  models of a group (or of a salted part of it) are brought together, and a model
  family that can score whole arrays (``array_loss``) does so there.
* Losses are summed in fixed point (``round(loss * scale)`` as BIGINT), so the
  score, and therefore the winner of a near tie, does not depend on row order
  or partitioning. At scale 1e6 and loss at most 20, a model can be scored over
  4.6e11 rows before the sum overflows, which ANSI mode reports as an error.
* Ties go to the lowest ``model_id``.

The caller supplies the model: ``build(left, right)`` returns named Column
expressions of the model from the two rows' columns (``left["x"]``), and
``loss(model, row)`` returns the per-row loss (``model["a"]``, ``row["x"]``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfit.functions.lines import line_from_pair, predict_line, truncated_residual
from sparkfit.functions.text import is_finite
from sparkfit.operators.joins import DEFAULT_BROADCAST_ROWS, ROWS_PER_TASK, SALT, HotKeys, join_per_key, salted
from sparkfit.operators.sampling import DIRECT_RANK_ROWS, group_sizes, sample_exact_streams, sample_valid_pairs
from sparkfit.session import checkpointed

SCORE_SCALE = 1e6
#: Row-by-model losses one scoring task should compute at most.
PAIRS_PER_TASK = 50_000_000
#: Models that a row meets at once; the cost of a join match and an aggregate lookup is shared among them.
MODELS_PER_PACK = 16
#: Row-by-model losses from which a fit is scored as arrays, if its model can be: starting Python is then worth it.
PAIRS_FOR_ARRAYS = 500_000_000
#: Rows scored at once as arrays, few enough for the losses to stay in a processor's cache.
ROWS_AT_ONCE = 128

Arrays = dict[str, np.ndarray]


class Fields:
    """Access to the columns of one side of a candidate: ``side["x"]``."""

    def __init__(self, prefix: str):
        self._prefix = prefix

    def __getitem__(self, name: str) -> Column:
        return F.col(self._prefix + name)


@dataclass(frozen=True)
class ConsensusModel:
    """A model family for the search: how to build one from two rows, and how to score a row."""

    build: Callable[[Fields, Fields], dict[str, Column]]
    loss: Callable[[Fields, Fields], Column]
    payload: tuple[str, ...]  # row columns the model reads
    #: The same loss for arrays, every model (first axis) against every row, as a new array.
    #: Its arguments hold the columns by name. Rows with a NULL payload are not given to it. Losses are 0 or more.
    array_loss: Callable[[Arrays, Arrays], np.ndarray] | None = None


def line_model(cutoff: float = 20.0, x: str = "x", y: str = "y") -> ConsensusModel:
    """Straight lines ``y = a*x + b`` scored by the vertical distance capped at ``cutoff``."""

    def build(left: Fields, right: Fields) -> dict[str, Column]:
        line = line_from_pair(left[x], left[y], right[x], right[y])
        return {"a": line["a"], "b": line["b"]}

    def loss(model: Fields, row: Fields) -> Column:
        return truncated_residual(row[y], predict_line(model["a"], model["b"], row[x]), cutoff)

    def array_loss(model: Arrays, row: Arrays) -> np.ndarray:
        distance = model["a"] * row[x]
        distance += model["b"]
        np.subtract(row[y], distance, out=distance)
        np.abs(distance, out=distance)
        return np.fmin(distance, cutoff, out=distance)

    return ConsensusModel(build, loss, (x, y), array_loss)


def _finite_loss(loss: Column) -> Column:
    return F.when(F.isnan(loss), F.raise_error(F.lit("consensus loss is NaN"))).otherwise(loss)


def consensus_candidates(
    rows: DataFrame,
    model: ConsensusModel,
    *,
    id_col: str,
    group_cols: list[str] | tuple[str, ...] = (),
    k: int = 256,
    seed=42,
    with_replacement: bool = False,
    differ_col: str | None = None,
    attempts: int = 8,
    skip_last: bool = False,
    score_scale: float = SCORE_SCALE,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    materialize: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
    direct_rank_rows: int = DIRECT_RANK_ROWS,
    best_only: bool = False,
) -> DataFrame:
    """Every candidate model with its score, or with ``best_only`` the lowest-score one of each group.

    Without replacement (the default), candidate ``i`` pairs the ``i``-th of
    ``min(k, n)`` rows drawn for the left side with the ``i``-th of an
    independent draw for the right side. With replacement, each of ``k``
    candidates draws its own two rows and redraws while ``differ_col`` is equal
    (``attempts`` tries, then the candidate is dropped).

    ``skip_last`` leaves the row with the largest id of each group out of
    every score (it may still be drawn). The rows are read several times
    (sizes, draws, scoring), so they are checkpointed first unless
    ``materialize`` is off because the caller already did so. Joins broadcast
    tables of at most ``broadcast_rows`` rows; beyond that, groups with more
    than ``rows_per_task`` rows are salted. Groups are ranked whole for the
    draws when none exceeds ``direct_rank_rows`` rows.

    Output: group columns, ``model_id``, ``left_id``, ``right_id``, the model's
    fields, ``score``, ``score_fp`` (the fixed-point sum) and ``n_rows`` (rows
    scored).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group_cols = list(group_cols)
    added_group = not group_cols
    if added_group:
        rows = rows.withColumn("_all", F.lit(0))
        group_cols = ["_all"]
    payload = [c for c in model.payload if c != id_col]
    data = rows.select(*group_cols, id_col, *payload)
    if materialize:
        data = checkpointed(data)
    # Every row meets k models, so k counts towards what one task should take of a group.
    sizes = group_sizes(data, group_cols, id_col, max(1, min(rows_per_task, PAIRS_PER_TASK // k)))
    as_arrays = scores_as_arrays(model, sizes.groups * k, sizes.total * k, broadcast_rows)
    if sizes.groups * k <= broadcast_rows and not as_arrays:
        # Otherwise scoring shuffles the rows anyway.
        data = spread_for_scoring(data, sizes.total * k)

    if with_replacement:
        pairs = sample_valid_pairs(
            data, group_cols, id_col, payload, differ_col or payload[0], k, seed, sizes,
            attempts=attempts, broadcast_rows=broadcast_rows,
        )
    else:
        drawn = sample_exact_streams(data, group_cols, id_col, k, seed, ["left", "right"], sizes,
                                     broadcast_rows=broadcast_rows, direct_rank_rows=direct_rank_rows)

        def side(stream: str, prefix: str) -> DataFrame:
            return drawn[stream].select(
                *group_cols,
                F.col("draw_rank").cast("long").alias("model_id"),
                *[F.col(c).alias(prefix + c) for c in [id_col] + payload],
            )

        pairs = side("left", "left_").join(side("right", "right_"), group_cols + ["model_id"])

    models = checkpointed(build_models(pairs, model, group_cols, id_col))
    fields = [c.removeprefix("model_") for c in models.columns if c.startswith("model_") and c != "model_id"]
    model_count = sizes.groups * k
    scored = data
    if skip_last:
        # The largest id of each group still joins every model, with weight 0, so no model loses its score.
        last = sizes.table.select(*group_cols, "_max_id")
        scored = join_per_key(scored, last, group_cols, sizes.groups, hot=sizes.hot, salt_by=F.col(id_col),
                              broadcast_rows=broadcast_rows).withColumn(
            "_weight", (F.col(id_col) != F.col("_max_id")).cast("long")
        ).drop("_max_id")
    sums = score_models(
        scored, models, model, id_col=id_col, group_cols=group_cols, model_count=model_count,
        hot=sizes.hot, score_scale=score_scale, broadcast_rows=broadcast_rows,
        weight_col="_weight" if skip_last else None, pairs=sizes.total * k,
    )
    n_scored = F.col("_n") - F.lit(1) if skip_last else F.col("_n")
    keys = group_cols + ["model_id"]
    if best_only:
        # Only the winners, one row per group, then meet the models.
        won = sums.groupBy(*group_cols).agg(F.min(F.struct("score_fp", "model_id")).alias("_won"))
        described = join_per_key(models, won.select(*group_cols, "_won.*"), keys, sizes.groups, broadcast_rows=broadcast_rows)
    else:
        # Both sides hold at most one row per model.
        described = join_per_key(sums, models, keys, model_count, broadcast_rows=broadcast_rows)
    out = join_per_key(described, sizes.table.select(*group_cols, "_n"), group_cols, sizes.groups,
                       broadcast_rows=broadcast_rows).select(
        *group_cols,
        "model_id",
        "left_id",
        "right_id",
        *[F.col("model_" + name).alias(name) for name in fields],
        (F.col("score_fp").cast("double") / F.lit(score_scale)).alias("score"),
        "score_fp",
        n_scored.cast("long").alias("n_rows"),
    )
    return out.drop("_all") if added_group else out


def scores_as_arrays(model: ConsensusModel, models: int, pairs: int, broadcast_rows: int) -> bool:
    """Whether to bring each group's rows and models together and score them as arrays."""
    return model.array_loss is not None and (models > broadcast_rows or pairs > PAIRS_FOR_ARRAYS)


def spread_for_scoring(data: DataFrame, pairs: int) -> DataFrame:
    """``data`` over enough partitions for ``pairs`` row-by-model losses.

    Adaptive execution sizes partitions by bytes, so a small table feeding a
    heavy join can end up in one task. Scoring costs rows times models, so rows
    sitting in fewer partitions than the cluster's default parallelism, or than
    ``pairs / PAIRS_PER_TASK``, are rebalanced round robin and saved once, and
    the draws and the scoring both read the rebalanced copy.
    """
    spark = data.sparkSession
    wanted = max(spark.sparkContext.defaultParallelism, -(-pairs // PAIRS_PER_TASK))
    if data.rdd.getNumPartitions() >= wanted:
        return data
    return checkpointed(data.repartition(wanted))


def build_models(pairs: DataFrame, model: ConsensusModel, group_cols: list[str], id_col: str) -> DataFrame:
    """One model per candidate pair: group columns, ``model_id``, ``left_id``, ``right_id``, ``model_<field>``."""
    fields = model.build(Fields("left_"), Fields("right_"))
    return pairs.select(
        *group_cols,
        "model_id",
        F.col("left_" + id_col).alias("left_id"),
        F.col("right_" + id_col).alias("right_id"),
        *[expr.alias("model_" + name) for name, expr in fields.items()],
    )


def score_models(
    rows: DataFrame,
    models: DataFrame,
    model: ConsensusModel,
    *,
    id_col: str,
    group_cols: list[str],
    model_count: int,
    hot: HotKeys | None = None,
    score_scale: float = SCORE_SCALE,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    weight_col: str | None = None,
    pairs: int = 0,
) -> DataFrame:
    """Sum every model's loss over the rows of its group: group columns, ``model_id``, ``score_fp``.

    ``score_fp`` is the sum of ``round(loss * score_scale)`` (times
    ``weight_col`` when given). ``model_count`` bounds the models' rows and
    decides, with the number of losses (``pairs``), between broadcasting them and
    a shuffle, in which the ``hot`` groups are salted. The models of a group come in packs, so the join output,
    which goes straight into a partial aggregate, has a row for each pack and
    not for each model. ``model_id`` must be unique in its group.
    """
    fields = [c.removeprefix("model_") for c in models.columns if c.startswith("model_") and c != "model_id"]
    if scores_as_arrays(model, model_count, pairs, broadcast_rows):
        return score_groups(rows, models, model, fields, id_col, group_cols, hot, score_scale, weight_col)
    pair_rows = join_per_key(
        rows,
        packed_models(models, fields, group_cols),
        group_cols,
        model_count,
        hot=hot,
        salt_by=F.col(id_col),
        broadcast_rows=broadcast_rows,
    )

    def total(place: int) -> Column:
        loss = _finite_loss(model.loss(Fields(f"_m{place}_"), Fields("")))
        fixed = F.floor(loss * F.lit(score_scale) + F.lit(0.5)).cast("long")
        return F.sum(fixed * F.col(weight_col) if weight_col is not None else fixed)

    places = range(MODELS_PER_PACK)
    sums = pair_rows.groupBy(*group_cols, "_pack", "_filled").agg(*[total(i).alias(f"_sum{i}") for i in places])
    unpacked = F.explode(F.array(*[
        F.when(F.getbit("_filled", F.lit(i)) == 1, F.struct(
            (F.col("_pack") * MODELS_PER_PACK + i).alias("model_id"), F.col(f"_sum{i}").alias("score_fp")
        ))
        for i in places
    ]))
    return sums.select(*group_cols, unpacked.alias("_m")).where(F.col("_m").isNotNull()).select(*group_cols, "_m.*")


def score_groups(
    rows: DataFrame,
    models: DataFrame,
    model: ConsensusModel,
    fields: list[str],
    id_col: str,
    group_cols: list[str],
    hot: HotKeys | None,
    score_scale: float,
    weight_col: str | None,
) -> DataFrame:
    """``score_models`` with ``array_loss``: each group is scored in one call, a hot one in as many as it has salts."""
    keys = list(group_cols)
    rows = rows.dropna(subset=list(model.payload))
    if hot is not None and hot.count:
        rows, models = salted(rows, models, keys, hot, F.col(id_col))
        keys.append(SALT)
    weights = [weight_col] if weight_col is not None else []
    array_loss, payload = model.array_loss, list(dict.fromkeys(model.payload))

    def score(points: pa.Table, lines: pa.Table) -> pa.Table:
        built = {name: lines["model_" + name].to_numpy()[:, None] for name in fields}
        columns = {name: points[name].to_numpy() for name in payload + weights}
        sums = np.zeros(lines.num_rows, dtype=np.int64)
        for start in range(0, points.num_rows if lines.num_rows else 0, ROWS_AT_ONCE):
            part = {name: values[start : start + ROWS_AT_ONCE] for name, values in columns.items()}
            losses = array_loss(built, part)
            # In place: new arrays would take longer than the sums.
            losses *= score_scale
            losses += 0.5
            fixed = np.floor(losses, out=losses)
            if weights:
                fixed *= part[weight_col]
            added = fixed.sum(axis=1)
            if np.isnan(added).any():
                raise ValueError("consensus loss is NaN")
            # Floating point adds whole numbers exactly up to 2**53, and faster than integers after a conversion.
            sums += added.astype(np.int64) if added.max() < 2**53 else fixed.astype(np.int64).sum(axis=1)
        return lines.select([*group_cols, "model_id"]).append_column("score_fp", pa.array(sums))

    schema = T.StructType([*(models.schema[c] for c in [*group_cols, "model_id"]), T.StructField("score_fp", T.LongType())])
    points = rows.select(*keys, *[c for c in payload + weights if c not in keys])
    # Keys under new names of their own: both sides may come from one table.
    lines = models.select(*[F.col(key).alias(key) for key in keys], "model_id", *["model_" + name for name in fields])
    sums = points.groupBy(*keys).cogroup(lines.groupBy(*keys)).applyInArrow(score, schema)
    return sums.groupBy(*group_cols, "model_id").agg(F.sum("score_fp").alias("score_fp"))


def packed_models(models: DataFrame, fields: list[str], group_cols: list[str]) -> DataFrame:
    """``MODELS_PER_PACK`` models in a row: field ``f`` of the model at place ``i`` is ``_m<i>_f``.

    A model's id divided by the pack's size gives ``_pack`` and, as the remainder, its place. The bits of ``_filled``
    tell which places hold a model.
    """
    size = F.lit(MODELS_PER_PACK).cast("long")
    place = F.pmod(F.col("model_id"), size)
    return models.groupBy(*group_cols, F.floor(F.col("model_id") / size).alias("_pack")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(model_id, {MODELS_PER_PACK}) AS int))")).alias("_filled"),
        *[
            F.max(F.when(place == i, F.col("model_" + name))).alias(f"_m{i}_{name}")
            for i in range(MODELS_PER_PACK)
            for name in fields
        ],
    )


def best_model(candidates: DataFrame, group_cols: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The lowest-score candidate of each group; ties go to the lowest ``model_id``."""
    group_cols = list(group_cols)
    rest = [c for c in candidates.columns if c not in group_cols and c not in ("score_fp", "model_id")]
    ranked = F.min(F.struct("score_fp", "model_id", *rest)).alias("_best")
    grouped = candidates.groupBy(*group_cols) if group_cols else candidates.groupBy()
    best = grouped.agg(ranked, F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 0)
    return best.select(*group_cols, "_best.model_id", *[F.col("_best." + c).alias(c) for c in rest])


def ransac_fit(
    rows: DataFrame,
    *,
    id_col: str = "id",
    x: str = "x",
    y: str = "y",
    group_cols: list[str] | tuple[str, ...] = (),
    k: int = 256,
    cutoff: float = 20.0,
    seed=42,
    skip_last: bool = False,
    with_replacement: bool = False,
    attempts: int = 8,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    materialize: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
    direct_rank_rows: int = DIRECT_RANK_ROWS,
) -> DataFrame:
    """Robust line fit per group: one row of ``model_id, left_id, right_id, a, b, score, n_rows``.

    Rows whose x or y is NULL, NaN or infinite are dropped first. A group of one
    row gives ``a = 0, b = y`` and score 0; a pair with equal x uses
    ``dx = 1e-4`` (without replacement) or is redrawn (with replacement).
    """
    valid = rows.where(is_finite(F.col(x)) & is_finite(F.col(y)))
    candidates = consensus_candidates(
        valid,
        line_model(cutoff, x, y),
        id_col=id_col,
        group_cols=group_cols,
        k=k,
        seed=seed,
        with_replacement=with_replacement,
        differ_col=x,
        attempts=attempts,
        skip_last=skip_last,
        broadcast_rows=broadcast_rows,
        materialize=materialize,
        rows_per_task=rows_per_task,
        direct_rank_rows=direct_rank_rows,
        best_only=True,
    )
    return best_model(candidates, group_cols)


def best_by_iterations(
    candidates: DataFrame, group_cols: list[str] | tuple[str, ...] = (), steps: list[int] | None = None
) -> DataFrame:
    """The best candidate among ``1..m`` for each ``m`` in ``steps`` (default 1, 2, 4, ...).

    A running minimum of ``(score, model_id)`` in ``model_id`` order, read at
    each ``m`` no larger than the number of candidates of the group.
    """
    group_cols = list(group_cols)
    order = Window.partitionBy(*group_cols).orderBy("model_id").rowsBetween(Window.unboundedPreceding, 0)
    rest = [c for c in candidates.columns if c not in group_cols and c not in ("score_fp", "model_id")]
    running = candidates.withColumn(
        "_best", F.min(F.struct("score_fp", "model_id", *rest)).over(order)
    )
    if steps is None:
        marks = F.expr("(model_id & (model_id - 1)) = 0")
    else:
        marks = F.col("model_id").isin([int(s) for s in steps])
    return running.where(marks).select(
        *group_cols,
        F.col("model_id").cast("int").alias("iterations"),
        F.col("_best.model_id").alias("model_id"),
        *[F.col("_best." + c).alias(c) for c in rest],
    )
