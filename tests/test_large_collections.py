"""Chunked FeatureCollection reads match whole-file reads. All test data is synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import length, spark_partition_id, to_json

from fieldtoll.sources import contents, geojson
from fieldtoll.sources.inbox import read_inbox
from fieldtoll.sources.json_pieces import split_feature_chunks
from tests.support import build

ADVERSARIAL_FRAGMENTS = [
    '"',
    "\\",
    '\\"',
    ",",
    "]",
    "[",
    "}",
    "{",
    '"features":[',
    "ñ",
    "漢",
    " ",
    "\n",
    "},{",
]


def random_collection(rng):
    def random_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(8)))

    def random_features():
        shapes = [build.square(1), None, random_text()]
        return [
            rng.choice(
                [{"shape": rng.choice(shapes), "features": [1, random_text()]}] * 5
                + [None, 7]
            )
            for _ in range(rng.choice([0, 1, 5, 25]))
        ]

    extra_members = [
        ("bbox", list(range(30))),
        ("crs", {"features": random_features()}),
        (random_text(), random_features()),
    ]
    members = rng.sample([*extra_members, ("features", random_features())], 2) + [
        ("features", random_features())
    ]
    json_options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
    serialized = [
        json.dumps({key: value}, **json_options)[1:-1]
        for key, value in rng.sample(members, 3)
    ]
    return rng.choice(["", "\ufeff"]) + "{" + ",".join(serialized) + "}"


def corrupt_text(rng, text):
    offset = rng.randrange(len(text))
    return text[:offset] + rng.choice(
        ["", text[offset + 1 :], "," + text[offset:], text[offset:] + "{}"]
    )


def collect_scanned_features(spark, path):
    features_df = geojson.scan_features(
        spark, path, to_json("feature").alias("feature")
    )
    sorted_df = features_df.orderBy("file_id", "feature_no")
    return build.values(
        sorted_df, "file_id", "file_name", "feature_no", "readable", "feature"
    )


@pytest.mark.parametrize("packed", [False, True])
def test_chunked_read_matches_whole_read_for_valid_and_corrupt_files(
    spark, tmp_path, monkeypatch, packed
):
    rng = random.Random(packed)
    texts = [random_collection(rng) for _ in range(120)]
    texts += [corrupt_text(rng, text) for text in texts] + [
        "",
        "[1, 2]",
        '{"features": 1}',
    ]
    texts += ['{"features": [' + "1," * 40 + suffix for suffix in (",1]}", "]}", "1}]")]
    files = [(f"{number:03d}.geojson", text) for number, text in enumerate(texts)]
    path = build.append_parquet(build.packed_inbox(*files), tmp_path / "files.parquet")
    for name, text in [] if packed else files:
        path = build.deliver(tmp_path / "files", name, text)
    expected = collect_scanned_features(spark, path)

    monkeypatch.setattr(geojson, "WHOLE_COLLECTION_BYTES", 0)
    monkeypatch.setattr(contents, "BLOCK_BYTES", 23)

    assert collect_scanned_features(spark, path) == expected
    assert (
        sum(not readable for *_, readable, _ in expected) > 50 and len(expected) > 1000
    )


def test_large_collection_is_split_across_partitions(spark, tmp_path, monkeypatch):
    places = [
        ("North", f"Town, [{n}]", f"{n:05d}", build.square(n)) for n in range(1, 5001)
    ]
    folder = build.deliver(
        tmp_path / "in", "all.geojson", build.feature_collection(*places)
    )
    build.deliver(tmp_path / "in", "_all.geojson.20220101T000000-0.old", "replaced")
    build.deliver(tmp_path / "in", "small.geojson", build.feature_collection(places[0]))
    monkeypatch.setattr(geojson, "WHOLE_COLLECTION_BYTES", 10_000)
    monkeypatch.setattr(contents, "BLOCK_BYTES", 10_000)

    features_df = geojson.read_boundaries(spark, folder).orderBy(*geojson.FEATURE_KEY)

    expected = [(1, number, f"{number:05d}") for number in range(1, 5001)] + [
        (2, 1, "00001")
    ]
    assert build.values(features_df, *geojson.FEATURE_KEY, "psgc_code") == expected
    chunks_df = split_feature_chunks(read_inbox(spark, f"{folder}/all.geojson"))
    sizes = chunks_df.select(spark_partition_id(), length("content")).collect()
    assert (
        len({partition_id for partition_id, _ in sizes}) > 1
        and max(size for _, size in sizes) < 25_000
    )
