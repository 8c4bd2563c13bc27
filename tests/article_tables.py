"""Small article tables for the tests."""

import datetime as dt
import os

from moodlens import schemas


def write_tables(spark, folder, tables: dict):
    """Write small tables as <name>.parquet files with the declared schemas."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def article(record_id, source="a.com.tr", themes="ECON_X", organizations=None, extras=None, tone="1",
            url=None, persons=None, names=None, partition_date=None):
    """One article row; partition_date defaults to the record's own date."""
    pd = partition_date or dt.date(int(record_id[:4]), int(record_id[4:6]), int(record_id[6:8]))
    tone_raw = None if tone is None else f"{tone},0,0"
    url = url if url is not None else (f"https://www.{source}/{record_id}" if source else None)
    return (record_id, pd, url, source, themes, persons, organizations, names, extras, tone_raw)
