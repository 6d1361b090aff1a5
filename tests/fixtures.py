"""Small raw ad tables built in memory for tests.

All campaign names, ids and costs here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendstar.sources.raw import RAW_SCHEMA

# Three platforms x four campaigns x two days; (campaign id, name, cost on day 1, cost on day 2).
GOLDEN = {
    "raw_google_ads": [
        (101, "Alpine Boots", 11.10, 12.20),
        (102, "City Bikes", 21.30, 22.40),
        (103, "Garden Tools", 31.50, 32.60),
        (104, "Desk Lamps", 41.70, 42.80),
    ],
    "raw_facebook_ads": [
        ("A1", "Tea Sampler", 13.05, 14.15),
        ("A2", "Board Games", 23.25, 24.35),
        ("A3", "Yoga Mats", 33.45, 34.55),
        ("A4", "Rain Jackets", 43.65, 44.75),
    ],
    "raw_tiktok_ads": [
        ("T1", "Phone Cases", 10.00, 15.25),
        ("T2", "Sneaker Drop", 20.50, 25.75),
        ("T3", "Fruit Snacks", 30.25, 35.50),
        ("T4", "Mini Drones", 40.75, 45.00),
    ],
}
FIELDS = {
    "raw_google_ads": ("campaign_id", "campaign_name", "cost", "date"),
    "raw_facebook_ads": ("campaign_id", "campaign_name", "amount_spent", "spending_date"),
    "raw_tiktok_ads": ("camp_id", "camp_name", "spend", "stat_time"),
}
DAYS = ("2023-10-01", "2023-10-02")


def payload(table: str, campaign_id, name, cost, day) -> str:
    id_field, name_field, cost_field, date_field = FIELDS[table]
    return json.dumps({id_field: campaign_id, name_field: name, cost_field: cost, date_field: day})


def golden_rows() -> dict[str, list[tuple]]:
    """Raw rows of the golden fixture: ids 1..8 per table, synced at 10:00 on the spend day."""
    out = {}
    for table, campaigns in GOLDEN.items():
        rows = []
        rid = 1
        for campaign_id, name, cost1, cost2 in campaigns:
            for day, cost in zip(DAYS, (cost1, cost2)):
                synced = datetime.fromisoformat(f"{day}T10:00:00")
                rows.append((rid, synced, payload(table, campaign_id, name, cost, day)))
                rid += 1
        out[table] = rows
    return out


def raw_frames(spark: SparkSession, rows: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    return {table: spark.createDataFrame(r, RAW_SCHEMA) for table, r in rows.items()}
