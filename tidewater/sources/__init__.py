"""Readers and writers: typed table scans, CSV loading, stored tables, exports and stream endpoints."""

from tidewater.sources.tables import (
    PURCHASE_SCHEMA, TOUCH_SCHEMA, TRIP_SCHEMA, USER_RECORD_SCHEMA, USER_SCHEMA, ZONE_SCHEMA,
    read_purchases, read_touches, read_trips, read_user_records, read_users, read_zones,
    load_csv_table, scan_csv, scan_parquet,
)
