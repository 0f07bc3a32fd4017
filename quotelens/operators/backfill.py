"""Daily history of the pair metrics over a date range.

For every day D of the range and every pair with a trade in the year up to D,
the pair metrics as of D. A pair's metrics change only on days on which it
trades or on which a trade leaves one of the windows. Each trade day therefore
adds its sums to all windows once and takes them out of each window once; a
running sum over these changes gives the metrics of whole spans of days, which
are written out as days at the very end. Sorting and summing grow with the
trade days, not with the days of the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.windows import as_date_column
from quotelens.operators import metrics as M
from quotelens.operators.asof import first_day_without
from quotelens.operators.enrich import PAIR_WINDOW_SPECS, ratio_of_sums

BACKFILL_COLUMNS = (
    "as_of",
    "entity_id",
    "instrument_id",
    "pair_trades_week",
    "pair_trades_year",
    "pair_volume_week",
    "pair_volume_month",
    "pair_volume_year",
    "buy_sell_ratio_week",
    "buy_sell_ratio_month",
)


#: The sums that the columns need, as (name, rollup measure, window).
SUMS = [spec for spec in PAIR_WINDOW_SPECS if spec[0] in BACKFILL_COLUMNS or not spec[0].startswith("pair_")]


def metric_spans(rollup: DataFrame, first, last) -> DataFrame:
    """Each pair's window sums over spans of days (``_from`` to ``_to``) within [first, last].

    Only spans with a trade in the twelve calendar months up to each of their days are kept.
    """
    lo, hi = as_date_column(first), as_date_column(last)
    windows = list(dict.fromkeys(window for _, _, window in SUMS))
    day = F.col("trade_date")
    # change 0 is the trade day itself; change i takes the day out of the i-th window
    days = F.array(day, *[first_day_without(window, day) for window in windows])
    changes = rollup.filter(day <= hi).select("*", F.posexplode(days).alias("_change", "_day"))
    so_far = Window.partitionBy(*M.PAIR_KEYS).orderBy("_day")
    running = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def added(measure, window):
        leaves = F.col("_change") == windows.index(window) + 1
        return F.when(F.col("_change") == 0, F.col(measure)).when(leaves, -F.col(measure))

    # of several changes on one day the last one has them all; the spans of the others are empty
    spans = changes.select(
        *M.PAIR_KEYS,
        F.greatest("_day", lo).alias("_from"),
        F.least(F.date_sub(F.lead("_day").over(so_far), 1), hi).alias("_to"),
        *[F.coalesce(F.sum(added(measure, window)).over(running), F.lit(0)).alias(name) for name, measure, window in SUMS],
    )
    return spans.filter((F.col("_from") <= F.col("_to")) & (F.col("pair_trades_year") > 0))


def backfill_daily_pair_metrics(trades: DataFrame, first, last) -> DataFrame:
    """Pair metrics as of every day in [first, last], for pairs active that day."""
    spans = metric_spans(M.pair_day_rollup(trades), first, last)
    ratios = {f"buy_sell_ratio_{label}": ratio_of_sums(label) for label in M.RATIO_WINDOWS}
    known = spans.withColumns(ratios).select("_from", "_to", *BACKFILL_COLUMNS[1:])
    return known.withColumn("as_of", F.explode(F.sequence("_from", "_to"))).select(*BACKFILL_COLUMNS)
