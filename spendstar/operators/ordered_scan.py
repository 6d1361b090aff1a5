"""Running totals, row numbers and neighbour values within ordered groups, at any group size.

A window partitioned by a group key sorts each whole group in one task. When one group
holds a large share of the rows (a platform ranking all its campaigns, or a campaign that
runs every day), that task becomes the bottleneck. :func:`ordered_scan` instead:

1. range-partitions the rows by (group keys, order) so a large group spans several
   consecutive slices, each of a bounded size, and checkpoints the slice-tagged rows:
   range bounds come from sampling, which can differ between two computations of an
   input whose row order is not fixed (such as a shuffle's output, or a recomputation
   after a lost executor), so the slices are fixed once before they are read twice;
2. computes local row numbers, running sums, previous and next values per
   (slice, group) with an ordinary window;
3. summarises each (slice, group) in one row (count, sums, first and last values) and
   runs a window over those summaries per group to get each slice's offsets and the
   values on either side of the slice boundary;
4. joins the offsets back on (slice, group).

The summaries hold at most one row per group and slice, so step 3 stays small however the
rows are distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.sources.tables import materialize

_SLICE = "_slice"
_LOCAL_RN = "_local_rn"
_LOCAL_N = "_local_n"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, str] | None = None,
    lags: Mapping[str, str] | None = None,
    leads: Mapping[str, str] | None = None,
    row_number: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add running sums, a row number and previous/next values per group in ``order``.

    ``sums`` maps output column to input column: the sum over the group's rows up to and
    including this one. ``lags``/``leads`` map output column to input column: the value on
    the previous/next row of the group (NULL at the group's ends). ``row_number`` names a
    1-based position column. ``order`` must make the order total where results depend on
    it; rows that tie on every order column fall in the same slice.
    """
    sums = dict(sums or {})
    lags = dict(lags or {})
    leads = dict(leads or {})
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [_as_col(c) for c in order]

    ranged = materialize(
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols).withColumn(_SLICE, F.spark_partition_id()),
        "ordered_scan",
    )
    local = Window.partitionBy(_SLICE, *keys).orderBy(*order_cols)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(_SLICE, *keys)
    cols = [F.row_number().over(local).alias(_LOCAL_RN), F.count(F.lit(1)).over(whole).alias(_LOCAL_N)]
    cols += [F.sum(src).over(running).alias(f"_run_{out}") for out, src in sums.items()]
    cols += [F.lag(src).over(local).alias(f"_lag_{out}") for out, src in lags.items()]
    cols += [F.lead(src).over(local).alias(f"_lead_{out}") for out, src in leads.items()]
    scanned = ranged.select("*", *cols)

    # One row per (slice, group): the slice's count and sums, its first and last values.
    first = F.col(_LOCAL_RN) == 1
    last = F.col(_LOCAL_RN) == F.col(_LOCAL_N)
    summary_cols = [F.max(_LOCAL_N).alias("_n")]
    summary_cols += [F.max(F.when(last, F.col(f"_run_{out}"))).alias(f"_tot_{out}") for out in sums]
    summary_cols += [F.max(F.when(last, F.struct(F.col(src).alias("v")))).alias(f"_last_{out}") for out, src in lags.items()]
    summary_cols += [F.max(F.when(first, F.struct(F.col(src).alias("v")))).alias(f"_first_{out}") for out, src in leads.items()]
    summary = scanned.where(first | last).groupBy(_SLICE, *keys).agg(*summary_cols)

    before = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    by_slice = Window.partitionBy(*keys).orderBy(_SLICE)
    offset_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n")]
    offset_cols += [F.sum(f"_tot_{out}").over(before).alias(f"_off_{out}") for out in sums]
    offset_cols += [F.lag(f"_last_{out}").over(by_slice).alias(f"_prev_{out}") for out in lags]
    offset_cols += [F.lead(f"_first_{out}").over(by_slice).alias(f"_next_{out}") for out in leads]
    names = [f"_of_{i}" for i in range(len(keys) + 1)]
    offsets = summary.select(*[F.col(k).alias(n) for k, n in zip([_SLICE, *keys], names, strict=True)], *offset_cols)

    # Null-safe, so that a group whose key is NULL goes on from slice to slice like any other.
    same = [F.col(k).eqNullSafe(F.col(n)) for k, n in zip([_SLICE, *keys], names, strict=True)]
    joined = scanned.join(offsets, same, "left")
    out_cols = []
    if row_number:
        out_cols.append((F.col(_LOCAL_RN) + F.col("_off_n")).alias(row_number))
    for out in sums:
        run, off = F.col(f"_run_{out}"), F.col(f"_off_{out}")
        total = F.coalesce(run, F.lit(0)) + F.coalesce(off, F.lit(0))
        out_cols.append(F.when(run.isNull() & off.isNull(), F.lit(None)).otherwise(total).alias(out))
    for out in lags:
        out_cols.append(F.when(first, F.col(f"_prev_{out}.v")).otherwise(F.col(f"_lag_{out}")).alias(out))
    for out in leads:
        out_cols.append(F.when(last, F.col(f"_next_{out}.v")).otherwise(F.col(f"_lead_{out}")).alias(out))
    return joined.select(*df.columns, *out_cols)
