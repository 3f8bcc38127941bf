"""Synthetic loss history with learnable patterns and edge-case rows for model tests."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pyarrow as pa

from fieldtoll.schemas import (
    AREA_COLUMNS,
    END,
    GRAND_TOTAL,
    RECORD_COLUMNS,
    START_DATE,
    TOTAL_AREA,
)
from tests.support import build

LOSS_PER_HECTARE = {"RICE": 20_000, "Corn ": 8_000, "MANGO": 90_000}
# Maps each category to (start month, duration in days, damage types).
HAZARDS = {
    "TYPHOON": (10, 3, ["WIND", "FLOODING"]),
    "MONSOON": (7, 9, ["FLOODING"]),
    "DROUGHT": (3, 60, ["WILTING"]),
    "PEST": (5, 20, ["INFESTATION", "WILTING"]),
    "ERUPTION": (1, 0, ["ASH"]),
}
EDGE_CASE_ROWS = [
    dict.fromkeys(RECORD_COLUMNS),
    dict.fromkeys(AREA_COLUMNS, math.nan),
    {GRAND_TOTAL: math.inf, "disaster_category": "Unknown", "province": None},
    {GRAND_TOTAL: -5.0, "disaster_category": " ", "disaster_name": "unknown"},
    {GRAND_TOTAL: 0.0, START_DATE: None, "municipality": None},
    {
        "province": "north\xa0",
        "commodity": None,
        "farmers_affected": -1,
        END: date(2000, 1, 1),
    },
]


def make_loss_history(size: int = 1500) -> pa.Table:
    """Generate ten years of loss records for 30 municipalities, each with one dominant hazard."""
    rng, categories = random.Random(12), list(HAZARDS)

    def make_record() -> dict:
        municipality_id = rng.randrange(30)
        commodity = rng.choice(list(LOSS_PER_HECTARE))
        category = (
            categories[municipality_id % 5]
            if rng.random() < 0.6
            else rng.choice(categories)
        )
        month, duration_days, damage_types = HAZARDS[category]
        start = date(rng.randint(2015, 2024), month, rng.randint(1, 28))
        area = rng.lognormvariate(2, 1.5)
        return {
            START_DATE: start,
            END: start + timedelta(duration_days),
            "province": f"PROVINCE {municipality_id // 4}",
            "municipality": f"TOWN {municipality_id}",
            "commodity": commodity,
            "disaster_type_raw": rng.choice(damage_types),
            "disaster_category": category,
            "disaster_name": f"{category} {start.day}",
            TOTAL_AREA: area,
            GRAND_TOTAL: LOSS_PER_HECTARE[commodity]
            * area
            * rng.lognormvariate(0, 0.2),
        }

    rows = [make_record() for _ in range(size)]
    return build.records(*rows, *rows[:30], *EDGE_CASE_ROWS * 3)
