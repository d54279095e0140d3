"""Per-ticker daily series metrics, computed in bounded chunks.

A series is one ticker's rows ordered by (date, permno). Several securities can share a symbol, so one
ticker may carry a large share of all rows, and a window partitioned by ticker alone would put that
whole series into one task. The series is therefore cut into chunks of about ``chunk_rows`` rows:

1. Rows per ticker are counted (a partial aggregation). A ticker of up to ``chunk_rows`` rows is a single
   chunk. For the few longer ones, a window over the ticker's days - one row per trading day, a size the
   calendar bounds - gives every day its starting position. Days whose starting positions fall in the same
   block of ``chunk_rows`` share a chunk, and a day with more rows than that is cut by ranges of permno.
2. Native window functions over (ticker, chunk), ordered by (date, permno), give running products,
   peaks and the 20-row rolling volatility within the chunk. All of them share one sort.
3. One row per chunk carries what came before it: the product of all earlier rows, the greatest index
   value so far, the series' first price, the returns just before the chunk (for the rolling window of
   its first 19 rows), and the product and peak of the calendar year that the chunk begins in.

Joining that carry table back gives every row its exact running values. It has the key that the windows
are partitioned by, so the daily rows are shuffled once after they are placed, however large it gets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiframe.config import cut_lineage

ROLLING_ROWS = 20
PERIODS_PER_YEAR = 252
PRICE_BASE = 100.0
CHUNK_ROWS = 1 << 17
DAY_PIECES = 1 << 20    # chunk numbers leave room for this many pieces of one day
CHUNK = ["ticker", "_chunk"]
CARRY = {"_p": "double", "_head": "array<double>", "_peak": "double", "_series_first": "double", "_halo": "array<double>",
         "_begun_year": "int", "_year_p": "double", "_year_peak": "double"}
METRICS = ["normalized_price", "cumulative_return_index", "drawdown", "rolling_20d_volatility", "_year_drawdown", "_year_wealth"]
# What a series has come to at a row: the product of all returns, the greatest index value and the first price.
STATE = ["_growth", "_top", "_start_price"]


def _carry(prefix: Column, local_max: Column, local_min: Column) -> Column:
    """Greatest value of prefix * x over a set whose max and min are given (a negative prefix flips them)."""
    return F.when(prefix >= 0, prefix * local_max).otherwise(prefix * local_min)


def long_series(named: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The tickers with more than ``chunk_rows`` rows, stored."""
    # At most one ticker per chunk_rows rows, so this table is small beside the rows.
    return F.broadcast(cut_lineage(named.groupBy("ticker").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk_rows).select("ticker")))


def _placed(named: DataFrame, chunk_rows: int) -> DataFrame:
    """Add ``_chunk``, ascending in series order, and ``_multi``: whether the ticker has several chunks."""
    long = long_series(named, chunk_rows)
    days = (named.join(long, "ticker", "left_semi").groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("permno").alias("_low"), F.max("permno").alias("_high")))
    before = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    block = F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / F.lit(chunk_rows))
    days = (days.select("ticker", "date", "_low", "_high", block.alias("_block"), F.ceil(F.col("_n") / F.lit(chunk_rows)).alias("_pieces"))
            .withColumn("_multi", F.max(F.col("_block") + F.col("_pieces")).over(Window.partitionBy("ticker")) > 1))
    share = (F.col("permno") - F.col("_low")) / (F.col("_high") - F.col("_low") + F.lit(1.0))
    piece = F.when(F.col("_pieces") > 1, F.floor(share * F.col("_pieces"))).otherwise(0)
    # The days are stored, so the planner knows their size and can leave the rows where they are.
    cut = (named.join(cut_lineage(days), ["ticker", "date"], "inner")
           .withColumn("_chunk", (F.col("_block") * F.lit(DAY_PIECES) + piece).cast("long"))
           .drop("_low", "_high", "_block", "_pieces"))
    whole = named.join(long, "ticker", "left_anti").withColumns({"_multi": F.lit(False), "_chunk": F.lit(0).cast("long")})
    return whole.unionByName(cut)


def _scanned(placed: DataFrame) -> DataFrame:
    """Running values within each chunk, and within each calendar year of it."""
    r = F.col("daily_return")
    factor, level = F.coalesce(F.lit(1.0) + r, F.lit(1.0)), F.when(r.isNotNull(), F.col("_q"))
    if "_factor" in placed.columns:
        # Rows from before stand for all earlier ones.
        factor, level = F.coalesce("_factor", factor), F.when(F.col("_factor").isNull(), level).otherwise(F.col("_level"))
    run = Window.partitionBy(*CHUNK).orderBy("year", "date", "permno").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    year = Window.partitionBy(*CHUNK, "year").orderBy("date", "permno").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed
            .withColumns({"_pos": F.row_number().over(run) - 1, "_q": F.product(factor).over(run), "_first": F.first("price").over(run)})
            .withColumns({"_most": F.max(level).over(run), "_least": F.min(level).over(run)})
            .withColumn("_year_q", F.product(factor).over(year))
            .withColumns({"_year_most": F.max("_year_q").over(year), "_year_least": F.min("_year_q").over(year)}))


def _carries(placed: DataFrame, halo: int) -> DataFrame:
    """One row per chunk of tickers with several chunks: everything that its rows need from earlier chunks."""
    scanned = _scanned(placed)
    size = F.count(F.lit(1)).over(Window.partitionBy(*CHUNK))
    value = F.struct(F.col("_pos").alias("pos"), F.coalesce("daily_return", F.lit(float("nan"))).alias("r"))
    years = cut_lineage(
        scanned.withColumn("_size", size).groupBy(*CHUNK, "year")
        .agg(F.max_by(F.struct("_q", "_most", "_least", "_first", "_year_q", "_year_most", "_year_least"), "_pos").alias("end"),
             F.collect_list(F.when(F.col("_pos") < halo, value)).alias("head"),
             F.collect_list(F.when(F.col("_pos") >= F.col("_size") - halo, value)).alias("tail")))
    returns = {name: F.transform(F.array_sort(F.flatten(F.collect_list(name))), lambda v: v["r"]) for name in ("head", "tail")}
    chunks = years.groupBy(*CHUNK).agg(F.max_by("end", "year").alias("end"), returns["head"].alias("_head"), returns["tail"].alias("tail"))

    order = Window.partitionBy("ticker").orderBy("_chunk")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    growth = F.coalesce(F.product("end._q").over(before), F.lit(1.0))
    earlier = F.flatten(F.collect_list("tail").over(order.rowsBetween(-halo, -1)))
    whole = (chunks.withColumn("_p", growth)
             .withColumn("peak", _carry(F.col("_p"), F.col("end._most"), F.col("end._least")))
             .select(*CHUNK, "_p", "_head", F.max("peak").over(before).alias("_peak"),
                     F.first("end._first").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_series_first"),
                     F.slice(earlier, F.greatest(F.size(earlier) - F.lit(halo) + 1, F.lit(1)), halo).alias("_halo")))

    # A chunk can only go on with the year that it begins in, so these are one row per chunk, too.
    order = Window.partitionBy("ticker", "year").orderBy("_chunk")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    begun = (years.withColumn("_year_p", F.product("end._year_q").over(before))
             .withColumn("peak", _carry(F.coalesce("_year_p", F.lit(1.0)), F.col("end._year_most"), F.col("end._year_least")))
             .withColumn("_year_peak", F.max("peak").over(before)).where(F.col("_year_p").isNotNull())
             .select(*CHUNK, F.col("year").alias("_begun_year"), "_year_p", "_year_peak"))
    # Stored, so the planner knows how small they are: their join leaves the daily rows where the windows put them.
    return cut_lineage(whole.join(begun, CHUNK, "left"))


def series_metrics(rows: DataFrame, window_rows: int = ROLLING_ROWS, periods: int = PERIODS_PER_YEAR,
                   base: float = PRICE_BASE, chunk_rows: int = CHUNK_ROWS, before: DataFrame | None = None) -> DataFrame:
    """Add the series metrics to rows with (ticker, date, permno, year, price, daily_return).

    Added columns: ``normalized_price``, ``cumulative_return_index``, ``drawdown``,
    ``rolling_20d_volatility``, and two for the yearly roll-ups: ``_year_wealth`` (product of 1 + r over
    the year's returns so far, a missing return counting as 0) and ``_year_drawdown`` (that wealth against
    its running peak). All are computed in series order, so repeated runs give identical bits.
    Rows with a null ticker belong to no series and get null metrics.

    With ``before`` (from :func:`rows_before`), ``rows`` hold whole years, and go on with series whose earlier years are known.
    The ``STATE`` columns are then added, too.
    """
    halo = window_rows - 1
    named, metrics = rows.where(F.col("ticker").isNotNull()), _metrics(window_rows, periods, base)
    added = METRICS if before is None else METRICS + STATE
    if before is not None:
        unset = F.lit(None).cast("double")
        named = named.withColumns({"_factor": unset, "_level": unset}).unionByName(before, allowMissingColumns=True)
    placed = _placed(named, chunk_rows)
    joined = _windowed(placed, halo).join(_carries(placed.where("_multi"), halo), CHUNK, "left")
    if before is not None:
        joined = joined.where(F.col("_factor").isNull())
    unnamed = rows.where(F.col("ticker").isNull()).select(*rows.columns, *[F.lit(None).cast("double").alias(c) for c in added])
    return joined.select(*rows.columns, *[metrics[c].alias(c) for c in added]).unionByName(unnamed)


def year_ends(scanned: DataFrame, window_rows: int = ROLLING_ROWS) -> DataFrame:
    """The last rows of each ticker-year with their state: all that later years need to know of it."""
    latest = Window.partitionBy("ticker", "year").orderBy(F.desc("date"), F.desc("permno"))
    return (scanned.where(F.col("ticker").isNotNull()).select("ticker", "year", "date", "permno", "daily_return", *STATE)
            .withColumn("_back", F.row_number().over(latest)).where(F.col("_back") < window_rows).drop("_back"))


def rows_before(ends: DataFrame, starts: DataFrame, window_rows: int = ROLLING_ROWS) -> DataFrame:
    """The rows of ``ends`` from which each ticker of ``starts`` goes on in its year ``_from``.

    The latest one has the state of the whole series up to there; the others only fill the rolling window.
    """
    latest = Window.partitionBy("ticker").orderBy(F.desc("year"), F.desc("date"), F.desc("permno"))
    last = F.col("_back") == 1
    return (ends.join(starts, "ticker").where(F.col("year") < F.col("_from"))
            .withColumn("_back", F.row_number().over(latest)).where(F.col("_back") < window_rows)
            .select("ticker", "year", "date", "permno", "daily_return", F.col("_start_price").alias("price"),
                    F.when(last, F.col("_growth")).otherwise(1.0).alias("_factor"), F.when(last, F.col("_top")).alias("_level")))


def own_series_metrics(rows: DataFrame, dealt_by: str = "permno", window_rows: int = ROLLING_ROWS, periods: int = PERIODS_PER_YEAR,
                       base: float = PRICE_BASE) -> DataFrame:
    """The columns of :func:`series_metrics` for series that are short enough for one chunk.

    All rows of a series have the same value of ``dealt_by``. Rows that are partitioned by that column stay where they are.
    A ticker that a single security trades under has at most one row per trading day, so it can be dealt by permno.
    """
    placed = rows.withColumns({"_chunk": F.col(dealt_by), "_multi": F.lit(False)})
    # There is nothing before the only chunk.
    carry = {name: F.lit(None).cast(kind) for name, kind in CARRY.items()}
    metrics = _metrics(window_rows, periods, base)
    found = _windowed(placed, window_rows - 1).withColumns(carry).select(*rows.columns, *[metrics[c].alias(c) for c in METRICS])
    return found.withColumns({c: F.when(F.col("ticker").isNotNull(), F.col(c)) for c in METRICS})


def _windowed(placed: DataFrame, halo: int) -> DataFrame:
    """Running values and the rolling deviation within each chunk."""
    frame = Window.partitionBy(*CHUNK).orderBy("year", "date", "permno").rowsBetween(-halo, Window.currentRow)
    return _scanned(placed).withColumn("_sd", F.stddev_pop(F.coalesce("daily_return", F.lit(float("nan")))).over(frame))


def _metrics(window_rows: int, periods: int, base: float) -> dict[str, Column]:
    """The metrics from the values within a row's chunk and what was carried into it."""
    halo = window_rows - 1
    r = F.col("daily_return")
    # Tickers with a single chunk have no carry row: they start from a product of 1 and no earlier peak.
    p = F.coalesce("_p", F.lit(1.0))
    index = F.when(r.isNotNull(), p * F.col("_q"))
    peak = F.greatest(F.col("_peak"), _carry(p, F.col("_most"), F.col("_least")))
    first_price = F.when(F.col("_multi"), F.col("_series_first")).otherwise(F.col("_first"))
    begun = F.col("year") == F.col("_begun_year")
    year_p = F.when(begun, F.col("_year_p")).otherwise(1.0)
    wealth = year_p * F.col("_year_q")
    year_peak = F.greatest(F.when(begun, F.col("_year_peak")), _carry(year_p, F.col("_year_most"), F.col("_year_least")))

    # The first rows of a later chunk take the rest of their rolling window from the returns before it.
    pos = F.col("_pos")
    need = F.lit(halo) - pos
    values = F.concat(F.slice("_halo", F.greatest(F.size("_halo") - need + 1, F.lit(1)), need), F.slice("_head", 1, pos + 1))
    mean = F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.lit(float(window_rows))
    variance = F.aggregate(values, F.lit(0.0), lambda total, x: total + (x - mean) * (x - mean)) / F.lit(float(window_rows))
    across = F.when((F.size(values) == window_rows) & ~F.isnan(mean), F.sqrt(variance))
    # Later rows have their whole window in the chunk; a missing return (NaN marker) makes the result undefined.
    inside = F.when(pos >= halo, F.nanvl("_sd", F.lit(None).cast("double")))
    deviation = F.when(F.col("_multi") & (pos < halo), across).otherwise(inside)

    return {
        "normalized_price": F.when(first_price.isNotNull() & (first_price != 0), F.col("price") / first_price * F.lit(base)),
        "cumulative_return_index": index,
        "drawdown": F.when(index.isNotNull() & peak.isNotNull() & (peak != 0), index / peak - F.lit(1.0)),
        "rolling_20d_volatility": deviation * F.lit(math.sqrt(periods)),
        "_year_drawdown": F.when(year_peak != 0, wealth / year_peak - F.lit(1.0)),
        "_year_wealth": wealth,
        "_growth": p * F.col("_q"),
        "_top": peak,
        "_start_price": first_price,
    }
