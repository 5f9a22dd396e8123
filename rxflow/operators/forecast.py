"""Weekly demand forecasts from past sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

C = F.col
HISTORY_DAYS = 91
WEEKS_AHEAD = 4
PAIR = ["product_id", "warehouse_id"]


def demand_forecast(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Expected units per week for every product and warehouse that sold in the 91 days before ``cutoff``.

    A pair's own weekly mean is noisy where it sells seldom, so it is blended
    with what its product's and its warehouse's totals suggest.  The two
    weights are those that would have forecast the last four weeks before the
    cutoff best (least squares).  Without sales to learn from, the own mean
    stands.  Sales on and after the cutoff play no part.
    """
    end = F.lit(cutoff)
    learned_at = F.lit(cutoff - dt.timedelta(days=7 * WEEKS_AHEAD))
    sold = sales.filter((C("event_type") == "SALE_CREATED") & (C("event_date") < end)).groupBy(*PAIR).agg(
        _units(end, HISTORY_DAYS).alias("now"), _units(learned_at, HISTORY_DAYS).alias("before"),
        _units(end, 7 * WEEKS_AHEAD).alias("after"),
    )
    sold = _weekly(_weekly(sold, "now"), "before")
    own, pooled = _weights(sold)
    weeks = F.explode(F.array(*[F.date_add(end, 7 * k) for k in range(WEEKS_AHEAD)]))
    forecast = F.greatest(own * C("now_own") + pooled * C("now_pooled"), F.lit(0.0))
    return sold.filter(C("now") > 0).select(*PAIR, weeks.alias("week_start"), forecast.alias("forecast_units"))


def _units(until: Column, days: int) -> Column:
    within = (C("event_date") < until) & (C("event_date") >= F.date_sub(until, days))
    return F.coalesce(F.sum(F.when(within, C("quantity").cast("bigint"))), F.lit(0))


def _weekly(sold: DataFrame, name: str) -> DataFrame:
    """Add a period's weekly mean and the one that the pair's product and warehouse suggest."""
    by_product = sold.groupBy("product_id").agg(F.sum(name).alias("__p"))
    by_warehouse = sold.groupBy("warehouse_id").agg(F.sum(name).alias("__w"))
    total = sold.agg(F.sum(name)).first()[0] or 1
    weeks = HISTORY_DAYS / 7
    return (
        sold.join(by_product, "product_id").join(by_warehouse, "warehouse_id")
        .withColumns({f"{name}_own": C(name) / weeks, f"{name}_pooled": C("__p") * C("__w") / (total * weeks)})
        .drop("__p", "__w")
    )


def _weights(sold: DataFrame) -> tuple[float, float]:
    """Weights of own and pooled mean that fit the last weeks before the cutoff best, none below zero."""
    x, z, y = C("before_own"), C("before_pooled"), C("after") / WEEKS_AHEAD
    sums = sold.filter(C("before") > 0).agg(*[F.coalesce(F.sum(a * b), F.lit(0.0)) for a, b in ((x, x), (x, z), (z, z), (x, y), (z, y))])
    xx, xz, zz, xy, zy = sums.first()
    area = xx * zz - xz * xz
    if area <= 1e-9 * xx * zz:
        return 1.0, 0.0
    own, pooled = (xy * zz - zy * xz) / area, (zy * xx - xy * xz) / area
    if own < 0:
        return 0.0, zy / zz
    return (xy / xx, 0.0) if pooled < 0 else (own, pooled)
