"""Declared schemas of every table the jobs read or write.

Sources are read with these schemas instead of inferring them, so a file with
a drifted type fails loudly rather than silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, NTZ, BIN = T.TimestampType(), T.TimestampNTZType(), T.BinaryType()
DEC = T.DecimalType(38, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- clicks -----------------------------------------------------------------

#: The nine positional fields of a click payload, in wire order.
CLICK_FIELDS = ("click_id", "user_id", "timestamp", "url", "country", "city",
                "browser", "os", "device")

#: Column families of the keyed click store and the fields each one holds.
CLICK_FAMILIES = {
    "click_data": ("user_id", "timestamp", "url"),
    "geo_data": ("country", "city"),
    "user_agent_data": ("browser", "os", "device"),
}

#: The eight non-key fields, in wire order.
CLICK_LEAVES = CLICK_FIELDS[1:]

MESSAGES = _struct(("key", BIN), ("value", BIN), ("topic", S), ("partition", I),
                   ("offset", L), ("timestamp", TS))

CLICK_STORE = T.StructType(
    [T.StructField("click_id", S, True)]
    + [T.StructField(fam, _struct(*[(f, S) for f in leaves]), True)
       for fam, leaves in CLICK_FAMILIES.items()])

DWELL_TIMES = _struct(("click_id", S), ("time_spent", D))

# --- meters -----------------------------------------------------------------

#: Measures read from the meter's own point-id columns.
METER_MEASURES = ("differential_pressure", "static_pressure", "flow_rate",
                  "flow_today", "flow_yesterday")
#: Measures read from the point-id columns of the meter's well.
WELL_MEASURES = ("casing_pressure", "tubing_pressure")
#: All seven measures, in output order.
MEASURES = METER_MEASURES + WELL_MEASURES

#: Descriptive attributes of the wide meter dimension, in output order.
ATTRIBUTES = ("container_id", "meter_name", "route", "location",
              "meter_function", "meters_lat", "meters_long", "wells_lat",
              "wells_long", "wells_name")

#: Derived columns of the stored series, in output order.
DERIVED = ("time_diff_minutes", "prod_rate", "diff_pres_30mean",
           "diff_pres_30std", "prod_rate_4h_mean", "prod_rate_12h_mean")

METERS = _struct(("container_id", L), ("container_name", S), ("route", S),
                 ("location", S), ("meter_function", S), ("lat", D),
                 ("long", D), ("well_id", L),
                 *[(m, L) for m in METER_MEASURES])

WELLS = _struct(("container_id", L), ("name", S), ("lat", D), ("long", D),
                *[(m, L) for m in WELL_MEASURES])

READINGS = _struct(("point_id", L), ("capture_date", NTZ), ("value", D))

ATTRIBUTE_TYPES = {"container_id": L, "meter_name": S, "route": S,
                   "location": S, "meter_function": S, "meters_lat": D,
                   "meters_long": D, "wells_lat": D, "wells_long": D,
                   "wells_name": S}

#: The stored wide series: attributes, measures as doubles, the slice
#: timestamp and the derived columns stored with two decimals.
SERIES_TARGET = _struct(*ATTRIBUTE_TYPES.items(), *[(m, D) for m in MEASURES],
                        ("timestamp", NTZ), *[(c, DEC) for c in DERIVED])

LOAD_AUDIT = _struct(("start_date", NTZ), ("end_date", NTZ))

#: Declared schema of each source table by name.
TABLES = {
    "click_messages": MESSAGES,
    "click_store": CLICK_STORE,
    "dwell_times": DWELL_TIMES,
    "meters": METERS,
    "wells": WELLS,
    "readings": READINGS,
    "series_target": SERIES_TARGET,
    "load_audit": LOAD_AUDIT,
}
