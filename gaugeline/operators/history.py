"""Dense meter series over a history of any length, cut into chunks of time.

A meter's rows are filled and its calculations run within one chunk at a time, so
that neither a long history nor a busy meter is a single task.  A chunk begins with
as many earlier rows as the calculations reach back to, and with each measure's last
value before these; they are dropped at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.time import interval, ntz
from gaugeline.operators import calcs as C
from gaugeline.operators import series as S
from gaugeline.schemas import MEASURES


def series(dimension: DataFrame, values: DataFrame, first: dt.datetime, last: dt.datetime,
           step: dt.timedelta, calcs: list[C.Calc], rows: int = 720) -> DataFrame:
    """Every meter on every slice from ``first`` to ``last``, filled and with ``calcs``.

    ``values`` has (container_id, timestamp, operation, value) slice means; ``rows`` is
    the length of a chunk, at least as long as the calculations reach back.
    """
    lead = C.lookback_rows(calcs)
    rows, size = max(rows, lead), max(rows, lead) * step
    chunks = (last - first) // size + 1
    start = ntz(first) + F.col("_chunk") * interval(size)
    early = F.greatest(start - interval(lead * step), ntz(first))

    meters = dimension.select(S.KEY, F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_chunk")) \
        if chunks > 0 else dimension.select(S.KEY, F.lit(0).alias("_chunk")).limit(0)
    end = F.least(start + interval(size - step), ntz(last))
    grid = meters.select(S.KEY, "_chunk", F.explode(F.sequence(early, end, interval(step))).alias(S.TS))

    # A value belongs to its own chunk, to the next one if that begins within reach of it,
    # and may be the last one known to all chunks after that.
    place = F.floor(F.timestamp_diff("SECOND", ntz(first), F.col(S.TS)) / step.total_seconds())
    values = values.where(F.col(S.TS).between(ntz(first), ntz(last))).select(
        S.KEY, S.TS, F.floor(place / rows).cast("int").alias("_own"),
        F.floor((place + lead) / rows).cast("int").alias("_until"),
        *[F.when(F.col("operation") == m, F.col("value")).alias(m) for m in MEASURES])
    near = values.withColumn("_chunk", F.explode(F.sequence("_own", "_until")))
    latest = values.groupBy(S.KEY, (F.col("_until") + 1).alias("_chunk")).agg(*[
        F.max(F.when(F.col(m).isNotNull(), F.struct(S.TS, m)))[m].alias(m) for m in MEASURES])
    before = Window.partitionBy(S.KEY).orderBy("_chunk")
    carried = (meters.join(latest, [S.KEY, "_chunk"], "left")
               .withColumns({m: F.last(m, ignorenulls=True).over(before) for m in MEASURES})
               .where(F.col("_chunk") > 0).withColumn(S.TS, early - interval(step)))

    known = [S.KEY, "_chunk", S.TS, *MEASURES]
    both = (grid.withColumn("_slot", F.lit(True))
            .unionByName(near.select(*known).withColumn("_slot", F.lit(False)), allowMissingColumns=True)
            .unionByName(carried.select(*known).withColumn("_slot", F.lit(True))))
    # Windows run over (meter, chunk), which stands in for the meter.
    both = both.withColumn(S.KEY, F.struct(S.KEY, "_chunk"))
    out = C.apply_calcs(S.forward_fill(S.onto_slots(both)), calcs)
    return out.where(F.col(S.TS) >= start).drop("_chunk").withColumn(S.KEY, F.col(S.KEY)[S.KEY])
