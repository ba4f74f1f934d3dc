"""Ranking, paging and diversification.

Two ranking strategies, chosen by whether the result is bounded:

* ``top_k_per`` keeps a literal number of rows per key with
  ``row_number() <= k``.  Spark plans this as a ``WindowGroupLimit`` that
  trims every key to ``k`` rows *before* the shuffle, so a key holding a
  third of the table (a crawler account, a viral article) never reaches one
  task whole.
* ``rank_within`` numbers *every* row of every key.  A window partitioned by
  the key would put a hot key's rows in one task, so instead the rows are
  range-partitioned on (key, order) - which splits a hot key across tasks -
  and positions are stitched together from per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import col_or_name
from feedlake.session import checkpoint_root


def _cols(cs) -> list[Column]:
    if cs is None:
        return []
    if isinstance(cs, (str, Column)):
        cs = [cs]
    return [col_or_name(c) for c in cs]


def top_k_per(df: DataFrame, keys, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key by ``order`` (which must be total), ranked from 1."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(int(k)))


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k: a ``TakeOrderedAndProject`` of k rows, then numbered."""
    order = _cols(order)
    head = df.orderBy(*order).limit(int(k))
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_within(df: DataFrame, keys, order: Sequence, rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Number every row from 1 within its key by ``order`` (which must be total).

    Rows are range-partitioned on (keys, order) and sorted inside each
    partition; ``monotonically_increasing_id`` then gives each row its place
    in its partition.  A row's rank is that place, minus the place of its
    key's first row in the partition, plus the rows of its key in earlier
    partitions.  Only one small table of (partition, key) counts is
    aggregated, so no task ever holds more than one range partition.
    ``keys`` are column names.

    The placed rows are checkpointed (to the shared checkpoint folder) before
    they are read twice: the range partitioner re-samples skewed inputs with
    a seed tied to the plan, so two evaluations could otherwise draw
    different boundaries.
    """
    key_names = [keys] if isinstance(keys, str) else list(keys or [])
    order_cols = _cols(order)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_spec = [F.col(k).asc_nulls_first() for k in key_names] + order_cols
    placed = (
        df.repartitionByRange(n, *sort_spec)
        .sortWithinPartitions(*sort_spec)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    checkpoint_root(spark)
    placed = placed.checkpoint(eager=True)
    if not key_names:
        counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(F.col("_pid").alias("_opid"),
                                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
        # One row per range partition: bounded by the partition count.
        ranked = placed.join(F.broadcast(offsets), F.col("_pid") == F.col("_opid"))
        return ranked.withColumn(rank_col, F.col("_off") + F.col("_pos") + 1).drop(
            "_pid", "_pos", "_off", "_opid")
    alias = {k: f"_k{i}" for i, k in enumerate(key_names)}
    per_part = placed.groupBy("_pid", *key_names).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*key_names).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select(
        F.col("_pid").alias("_ppid"), *[F.col(k).alias(a) for k, a in alias.items()], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prev"))
    cond = [F.col("_pid") == F.col("_ppid")] + [F.col(k).eqNullSafe(F.col(a)) for k, a in alias.items()]
    ranked = placed.join(per_part, cond).withColumn(
        rank_col, F.col("_pos") - F.col("_first") + F.col("_prev") + 1)
    return ranked.drop("_pid", "_pos", "_ppid", "_first", "_prev", *alias.values())


def page_columns(rank: str = "rank", per_page: int = 20) -> Column:
    return (F.floor((F.col(rank) - 1) / F.lit(per_page)) + 1).cast("long")


def paginate(df: DataFrame, keys, order: Sequence, per_page: int = 20, rank_col: str = "rank") -> DataFrame:
    """Every row with its rank, page, the key's total and page count.

    ``per_page`` below 1 reads as 20.  Pages past the end are simply absent.
    """
    per_page = per_page if per_page >= 1 else 20
    ranked = rank_within(df, keys, order, rank_col)
    key_names = [keys] if isinstance(keys, str) else list(keys or [])
    if key_names:
        totals = df.groupBy(*key_names).agg(F.count(F.lit(1)).alias("total"))
        ranked = ranked.join(totals, key_names)
    else:
        total = df.count()
        ranked = ranked.withColumn("total", F.lit(total).cast("long"))
    return (ranked.withColumn("page", page_columns(rank_col, per_page))
            .withColumn("pages", F.ceil(F.col("total") / F.lit(per_page)).cast("long")))


def diversify(scored: DataFrame, limit: int, key: str = "user_id", category: str = "category",
              score_key: str = "score_key", item: str = "content_id", n_candidates: str | None = None,
              rank_col: str = "rank") -> DataFrame:
    """Cap each category at ``max(1, limit // 3)`` rows, then append the best leftovers.

    Lists no longer than ``limit`` keep plain score order.  ``n_candidates``
    names a column with each key's full candidate count when ``scored`` holds
    only a pruned subset of the candidates.
    """
    cap = max(1, limit // 3)
    by_cat = Window.partitionBy(key, category).orderBy(F.col(score_key).desc(), F.col(item).asc())
    out = scored.withColumn("_cat_rank", F.row_number().over(by_cat))
    if n_candidates is None:
        out = out.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
        n_candidates = "_n"
    tier = F.when((F.col("_cat_rank") > cap) & (F.col(n_candidates) > limit), 1).otherwise(0)
    out = out.withColumn("_tier", tier)
    final = Window.partitionBy(key).orderBy(F.col("_tier").asc(), F.col(score_key).desc(), F.col(item).asc())
    out = out.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= F.lit(int(limit)))
    return out.drop("_cat_rank", "_n", "_tier")
