"""Split a table into time-based batches for backfills and replays."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_dt_interval, percentile_approx

from shelfpulse.functions.dates import EPOCH, epoch_seconds, start_of_day


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches of similar size, in chronological order.

    Rows with the same timestamp stay in one batch, and null timestamps go in the first batch.
    """
    seconds = epoch_seconds(col(time_col)).cast("bigint")
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = (
        df.agg(percentile_approx(seconds, probabilities, 100)).first()[0]
        if probabilities
        else []
    )
    boundaries = [
        start_of_day(EPOCH) + make_dt_interval(secs=lit(quantile))
        for quantile in quantiles or [0] * len(probabilities)
    ]
    before_boundary = [
        col(time_col).isNull() | (col(time_col) < boundary) for boundary in boundaries
    ]
    predicate_pairs = pairwise([lit(False), *before_boundary, lit(True)])
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in predicate_pairs
    ]
