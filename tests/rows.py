"""Builders of small input rows for edge-case tests."""

import datetime as dt
from decimal import Decimal

from tidewater.sources.tables import PURCHASE_SCHEMA, TOUCH_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA

_TRIP_DEFAULTS = dict(vendor_id=1, pickup_ts=dt.datetime(2018, 1, 10, 12, 0), dropoff_ts=dt.datetime(2018, 1, 10, 12, 20),
                      passenger_count=1, trip_distance=1.0, rate_code_id=1, store_and_fwd_flag="N",
                      pu_location_id=1, do_location_id=2, payment_type=1, fare_amount=Decimal("10.00"),
                      extra=Decimal("0.00"), mta_tax=Decimal("0.50"), tip_amount=Decimal("0.00"),
                      tolls_amount=Decimal("0.00"), improvement_surcharge=Decimal("0.30"),
                      total_amount=Decimal("10.80"))


def trips(spark, *rows):
    data = []
    for r in rows:
        row = dict(_TRIP_DEFAULTS)
        row.update(r)
        if "hour" in row:
            row["pickup_ts"] = dt.datetime(2018, 1, 10, row.pop("hour"), 5)
        for key in ("total_amount", "fare_amount"):
            if isinstance(row[key], (int, float)):
                row[key] = Decimal(str(row[key])).quantize(Decimal("0.01"))
        data.append(tuple(row[f.name] for f in TRIP_SCHEMA.fields))
    return spark.createDataFrame(data, TRIP_SCHEMA)


def zones(spark, *rows):
    return spark.createDataFrame([(i, b, z, "Core") for i, b, z in rows], ZONE_SCHEMA)


def touches(spark, *rows):
    """Rows of (utm_date text, user_id, utm_source)."""
    return spark.createDataFrame(list(rows), TOUCH_SCHEMA)


def purchases(spark, *rows):
    """Rows of (purchase_id, purchase_date text, user_id, amount)."""
    return spark.createDataFrame([(i, d, u, None if a is None else Decimal(str(a)).quantize(Decimal("0.01")))
                                  for i, d, u, a in rows], PURCHASE_SCHEMA)
