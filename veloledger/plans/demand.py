"""When the demand at a station changed for good.

A station's share of all rides is taken as constant within spans of dates. The
likelihood of its rides chooses the spans, and each further span must earn its
price. As only the share counts, weather and seasons that all stations have in
common make no break.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veloledger.functions.timefn import local_date
from veloledger.plans.trips import current_rides
from veloledger.session import saved

#: What each span after the first costs, in units of twice the log-likelihood.
SPAN_PRICE = 10.0


def cheapest_spans(own: np.ndarray, everyone: np.ndarray, price: float = SPAN_PRICE) -> list[tuple[int, int]]:
    """Ranges [start, end) that cut the dates at the least cost; ``everyone``'s counts are above 0.

    A range with S of T rides costs -2 S ln(S / T).
    """
    s, t = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (own, everyone))
    least, start = np.full(len(s), -price), np.zeros(len(s), int)
    for end in range(1, len(s)):
        rides, total = s[end] - s[:end], t[end] - t[:end]
        cost = least[:end] + price - 2 * rides * np.log(np.where(rides > 0, rides, total) / total)
        start[end] = cost.argmin()
        least[end] = cost[start[end]]
    spans, end = [], len(own)
    while end:
        spans.append((int(start[end]), end))
        end = int(start[end])
    return spans[::-1]


def station_demand_breaks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The spans of each station: station_id, from_date, to_date, rides and share of all rides."""
    counts = saved(current_rides(spark, landing_dir).dropna(subset=["start_station_id", "started_at"])
                   .groupBy(F.col("start_station_id").alias("station_id"), local_date("started_at").alias("day"))
                   .agg(F.count(F.lit(1)).alias("rides")), "station-day-rides")
    totals = counts.groupBy("day").agg(F.sum("rides").alias("rides")).orderBy("day").collect()  # a row for each date
    dates, everyone = [r["day"] for r in totals], np.array([r["rides"] for r in totals])

    def spans(station: pd.DataFrame) -> pd.DataFrame:
        """All spans of one station, which has a row for each date with rides."""
        own = pd.Series(station["rides"].to_numpy(), station["day"]).reindex(dates, fill_value=0).to_numpy()
        return pd.DataFrame([(station["station_id"].iloc[0], dates[a], dates[b - 1], own[a:b].sum(), own[a:b].sum() / everyone[a:b].sum())
                             for a, b in cheapest_spans(own, everyone)],
                            columns=["station_id", "from_date", "to_date", "rides", "share"])

    return counts.groupBy("station_id").applyInPandas(
        spans, "station_id string, from_date date, to_date date, rides long, share double")
