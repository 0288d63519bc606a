"""Helpers to write small hand-made tables as a dataset folder."""

from __future__ import annotations

import datetime as dt
import os

from prodlens.sources import SCHEMAS


def write_tables(spark, folder: str, **tables) -> str:
    """Write each ``name=[rows]`` as ``folder/name.parquet`` with the table's schema."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(day: int, hour: float = 0.0, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day) + dt.timedelta(hours=hour)
