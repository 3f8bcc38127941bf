import json
import math

import pytest
from fieldtoll.schemas import GRAND_TOTAL
from fieldtoll.sources.geojson import read_boundaries
from tests.support import build

POLYGON_WITH_HOLE = build.square(5.12345678901234)["coordinates"] * 2
MULTIPOLYGON = {
    "type": "MultiPolygon",
    "coordinates": [POLYGON_WITH_HOLE, build.square(1e-7)["coordinates"]],
}
FEATURES = [
    ("South", "Cole", 3, MULTIPOLYGON),
    ("North", "Alda", "001", build.square(0)),
    ("North", "Alda", "001", dict(reversed(build.square(0.0).items()))),
    ("North", None, "002", build.square(1)),
    (" north", "alda", "004", "POLYGON ((0 0))"),
    ("North", "Unused", "005", build.square(2)),
]
RECORDS = [
    {},
    {"commodity": None, "municipality": "alda"},
    {"commodity": "Corn", GRAND_TOTAL: math.inf},
    {"year": 2000},
    {"psgc_code": "002", "municipality": None, GRAND_TOTAL: math.nan},
    {"psgc_code": "3", "province": "SOUTH", "municipality": "COLE", "year": 2000},
    {"psgc_code": "004", "municipality": "ELSEWHERE"},
]


@pytest.fixture
def boundaries(tmp_path):
    text = build.feature_collection(*FEATURES)
    build.deliver(tmp_path / "boundaries", "cut off.geojson", text[:-2])
    return build.deliver(
        tmp_path / "boundaries", "whole.geojson", text.encode("utf-8-sig")
    )


@pytest.fixture
def table(tmp_path):
    return build.append_parquet(build.records(*RECORDS), tmp_path / "losses")


def read_feature_properties(path, *names):
    features = json.loads(path.read_text())["features"]
    return [
        tuple(feature["properties"][name] for name in names) for feature in features
    ]


def test_reads_only_files_containing_exactly_one_json_value(spark, tmp_path, caplog):
    text = build.feature_collection(FEATURES[1])
    contents = [text + "x", text + text, text.replace('"', "'"), "", "[]", f" {text}\n"]
    files = build.packed_inbox(*[("made-up.geojson", content) for content in contents])
    features_df = read_boundaries(
        spark, build.append_parquet(files, tmp_path / "files.parquet")
    )
    assert build.values(features_df, "file_id") == [6]
    assert "Unreadable boundary files (4)" in caplog.text
