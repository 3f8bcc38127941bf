"""Read and write GeoJSON. Geometry is kept as a JSON string, so every geometry type is preserved.

Two formats are supported. A FeatureCollection is a single JSON value, so a large one must be split
at feature boundaries to be processed in parallel. Newline-delimited GeoJSON has one feature per
line and needs no such step. It is detected by a `.geojsonl`, `.jsonl` or `.ndjson` suffix, or by
the marker file in a directory written by this module.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    every,
    expr,
    format_string,
    from_json,
    isnotnull,
    json_object_keys,
    lit,
    struct,
    substr,
    to_json,
    try_variant_get,
    when,
)

from fieldtoll.core.columns import nullify_non_finite, require_columns
from fieldtoll.core.distribution import (
    prepare_lookup_side,
    with_row_number,
    coalesce_if_small,
)
from fieldtoll.core.reporting import log_findings
from fieldtoll.core.storage import StoragePath, escape_glob, replacing, require_path
from fieldtoll.core.workspace import materialize
from fieldtoll.errors import LayoutError
from fieldtoll.session import default_settings
from fieldtoll.sources.contents import with_content
from fieldtoll.sources.exports import to_json_object, write_json_document
from fieldtoll.sources.inbox import (
    CONTENT_TEXT_SQL,
    decode_file_name_sql,
    file_size,
    is_packed,
    read_visible_files,
)
from fieldtoll.sources.json_pieces import CHUNK_FEATURES_SQL, split_feature_chunks

log = logging.getLogger(__name__)

GEOMETRY = "geometry_geojson"
# Column of extra JSON members, without enclosing braces, written alongside the listed properties.
OTHER_PROPERTIES = "other_properties"
FEATURE_KEY = ("file_id", "feature_no")
COLLECTION_PREFIX = '{"type":"FeatureCollection","features":['
COLLECTION_SUFFIX = "]}"
JSON_LINES_SUFFIXES = (".geojsonl", ".jsonl", ".ndjson")
# Collections larger than this are parsed in chunks.
WHOLE_COLLECTION_BYTES = 16 * 2**20

_JSON_LINES_MARKER = "_features.geojsonl"
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class BoundaryProperties:
    """The feature property keys for a boundary's province, municipality and PSGC code."""

    province_name: str = "adm2_en"
    municipality_name: str = "adm3_en"
    psgc_code: str = "adm3_psgc"


DEFAULT_BOUNDARY_PROPERTIES = BoundaryProperties()


def scan_features(spark: SparkSession, path: str, *columns: Column) -> DataFrame:
    """Materialize `columns`, computed from the `feature` variant, for each feature at `path`.

    Rows also have `file_name`, plus `file_id` and `feature_no` for the read order. Loose files are
    read in name order. Duplicate JSON keys take the last value. A file or line with invalid JSON
    yields a row with `readable` false. Such rows and empty collections have a null `feature_no`.
    """
    require_path(spark, path, may_be_empty=True)
    json_lines_glob = f"*{{{','.join(JSON_LINES_SUFFIXES)}}}"
    is_json_lines = path.rstrip("/").endswith(JSON_LINES_SUFFIXES) or (
        not is_packed(path) and StoragePath(spark, path).first_child(json_lines_glob)
    )
    with default_settings(spark, _ALLOW_DUPLICATE_KEYS_CONF):
        return (_scan_lines if is_json_lines else _scan_collections)(
            spark, path, columns
        )


def _parse_json_content(schema: str) -> Column:
    """Parse `content` into `document`, setting `complete` if it is exactly one JSON value."""
    wrapped = concat(
        lit('{"document":'), expr(CONTENT_TEXT_SQL), lit(',"complete":true}')
    )
    return from_json(
        wrapped, f"document {schema}, complete boolean", _STRICT_JSON_OPTIONS
    )


def _read_files_with_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return the files at `path`. Loose files get their row number in name order as `file_id`."""
    files = read_visible_files(spark, path)
    return (
        files if is_packed(path) else with_row_number(files, ["file_name"], "file_id")
    )


def _scan_collections(
    spark: SparkSession, path: str, columns: Sequence[Column]
) -> DataFrame:
    """Scan FeatureCollections. A large file stays marked unreadable unless all its chunks parse."""
    files = _read_files_with_ids(spark, path)
    is_large = file_size(files) > WHOLE_COLLECTION_BYTES
    whole_files = with_content(files.withColumn("large", is_large), ~is_large)
    scanned = _features(whole_files, "features", ["file_name", "large"], columns)
    if scanned.filter("large").isEmpty():
        return scanned.drop("large")
    chunks = split_feature_chunks(files.filter(is_large))
    chunk_features = _features(
        chunks, CHUNK_FEATURES_SQL, ["piece", "goes_on"], columns
    ).drop("goes_on")
    file_names = scanned.filter("large").select("file_id", "file_name")
    offsets = materialize(
        _compute_feature_offsets(chunk_features).join(file_names, "file_id")
    )
    with_offsets = chunk_features.join(
        prepare_lookup_side(offsets), ["file_id", "piece"]
    )
    renumbered = with_offsets.withColumn("feature_no", expr("int(feature_no + shift)"))
    remaining = scanned.drop("large").join(
        prepare_lookup_side(offsets), "file_id", "left_anti"
    )
    return remaining.unionByName(renumbered.drop("piece", "shift"))


def _features(
    collections: DataFrame,
    features_sql: str,
    passthrough: Sequence[str],
    columns: Sequence[Column],
) -> DataFrame:
    """Materialize `columns` for the features that `features_sql` selects from each collection."""
    return materialize(
        collections.withColumn(
            "parsed", _parse_json_content("struct<features: array<variant>>")
        )
        .selectExpr(
            "file_id",
            *passthrough,
            "parsed.complete IS NOT NULL AS readable",
            "if(parsed.complete, parsed.document.features, NULL) AS features",
        )
        .selectExpr(
            "* EXCEPT (features)",
            f"posexplode_outer({features_sql}) AS (index, feature)",
        )
        .select(
            *passthrough,
            "readable",
            "file_id",
            expr("index + 1 AS feature_no"),
            *columns,
        )
    )


def _compute_feature_offsets(chunk_features: DataFrame) -> DataFrame:
    """Return the number of preceding features as `shift` for each chunk of a fully readable file."""
    file_window = Window.partitionBy("file_id")
    chunk_aggs = count("feature_no").alias("size"), every("readable").alias("readable")
    return (
        chunk_features.groupBy("file_id", "piece")
        .agg(*chunk_aggs)
        .withColumn(
            "shift", F.sum("size").over(file_window.orderBy("piece")) - col("size")
        )
        .withColumn("readable", every("readable").over(file_window))
        .filter("readable")
        .select("file_id", "piece", "shift")
    )


def _scan_lines(spark: SparkSession, path: str, columns: Sequence[Column]) -> DataFrame:
    """Scan one feature per line, deriving a missing `file_id` or `feature_no` from its position."""
    text_df = spark.read.text(escape_glob(path))
    explicit_keys = [
        try_variant_get("feature", f"$.{key}", "bigint").alias(key)
        for key in FEATURE_KEY
    ]
    lines = materialize(
        text_df.filter(col("value").rlike(r"\S"))
        .selectExpr(
            f"{decode_file_name_sql('_metadata.file_name')} AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line",
            "value AS content",
        )
        .withColumn("parsed", _parse_json_content("variant"))
        .selectExpr(
            "*", "parsed.complete IS NOT NULL AS readable", "parsed.document AS feature"
        )
        .select(
            "file_name",
            "readable",
            "block",
            "line",
            struct(*explicit_keys).alias("own"),
            *columns,
        )
    )
    block_aggs = count("*").alias("lines"), F.max("line").alias("last")
    blocks = lines.groupBy("file_name", "block").agg(*block_aggs)
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = blocks.select(
        "file_name", "block", (running_count - col("last")).alias("shift")
    )
    return (
        lines.join(prepare_lookup_side(offsets), ["file_name", "block"])
        .join(
            prepare_lookup_side(
                _read_files_with_ids(spark, path)["file_id", "file_name"]
            ),
            "file_name",
        )
        .selectExpr(
            "file_name",
            "readable",
            "coalesce(own.file_id, file_id) AS file_id",
            "try_cast(if(readable, nvl(own.feature_no, line + shift), NULL) AS int) AS feature_no",
            "* EXCEPT (file_name, readable, block, line, own, shift, file_id)",
        )
    )


def filter_readable_features(scanned: DataFrame) -> DataFrame:
    """Return the features found by `scan_features`, dropping the file placeholder rows."""
    return scanned.filter(isnotnull("feature_no")).drop("file_name", "readable")


def warn_unreadable_files(scanned: DataFrame) -> None:
    """Log each file that is invalid JSON or contains an invalid JSON line."""
    unreadable = (
        coalesce_if_small(scanned).filter("NOT readable").select("file_name", "file_id")
    )
    log_findings(log, "Unreadable boundary files", unreadable.distinct())


def feature_members(path: str) -> Column:
    """Return the object at this JSON path of `feature` as a map, which is empty for non-objects."""
    map_type = "map<string, variant>"
    return coalesce(
        try_variant_get("feature", path, map_type), expr(f"CAST(map() AS {map_type})")
    )


def feature_property(name: str, data_type: str = "string") -> Column:
    """Extract a property of `feature`. A JSON number read as a string yields its digits."""
    return try_variant_get("feature", f'$.properties["{name}"]', data_type)


def feature_geometry() -> Column:
    """Return the geometry of `feature` as a JSON string, or null if it is not a JSON object.

    Keys are sorted and numbers normalized, so equal geometries serialize identically.
    """
    geometry_json = to_json(try_variant_get("feature", "$.geometry", "variant"))
    return when(geometry_json.startswith("{"), geometry_json)


def read_boundaries(
    spark: SparkSession,
    path: str,
    properties: BoundaryProperties = DEFAULT_BOUNDARY_PROPERTIES,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read GeoJSON in either format into one row per feature, logging unreadable files.

    Raises `LayoutError` if no feature has the source property of a `required` column, even as an
    explicit null, since the property name is then probably misspelled.
    """
    property_keys = asdict(properties)
    presence_flags = [
        feature_property(property_keys[name], "variant").isNotNull()
        for name in required
    ]
    scanned = scan_features(
        spark,
        path,
        *[feature_property(key).alias(name) for name, key in property_keys.items()],
        try_variant_get("feature", "$.geometry.type", "string").alias("geometry_type"),
        feature_geometry().alias(GEOMETRY),
        array(*presence_flags).cast("array<boolean>").alias("stated"),
    )
    warn_unreadable_files(scanned)
    if required and scanned.filter(array_min("stated")).isEmpty():
        found = scanned.agg(
            *[bool_or(col("stated")[i]) for i in range(len(required))]
        ).first()
        if missing := [
            property_keys[name] for name, present in zip(required, found) if not present
        ]:
            raise LayoutError(f"No feature has the properties: {', '.join(missing)}.")
    return filter_readable_features(scanned).drop("stated")


def to_feature_json(
    properties: Sequence[str],
    members: Column | None = None,
    other_properties: Column | None = None,
) -> Column:
    """Serialize a row as a GeoJSON Feature with its geometry as an object, keeping null fields.

    `members` and `other_properties` are extra JSON members for the feature and its properties.
    """

    def with_trailing_comma(text: Column | None) -> Column:
        return lit("") if text is None else coalesce(concat(text, lit(",")), lit(""))

    template = '{"type":"Feature",%s"geometry":%s,"properties":{%s%s}'
    properties_json = substr(to_json_object(properties), lit(2))
    parts = (
        with_trailing_comma(members),
        GEOMETRY,
        with_trailing_comma(other_properties),
        properties_json,
    )
    return format_string(template, *parts)


def write_features(
    features: DataFrame,
    path: str,
    properties: Sequence[str],
    order: Sequence[Column | str],
) -> None:
    """Write the rows whose geometry is a JSON object as one FeatureCollection, sorted by `order`.

    If `path` ends in one of `JSON_LINES_SUFFIXES`, write a directory of JSON Lines instead.
    """
    require_columns(features, [*FEATURE_KEY, GEOMETRY, *properties])
    valid_features = nullify_non_finite(features).filter(
        json_object_keys(GEOMETRY).isNotNull()
    )
    other_properties = (
        col(OTHER_PROPERTIES) if OTHER_PROPERTIES in features.columns else None
    )
    feature_json = to_feature_json(
        properties, format_string('"id":"%s/%s"', *FEATURE_KEY), other_properties
    )
    if path.rstrip("/").endswith(JSON_LINES_SUFFIXES):
        write_feature_lines(valid_features.orderBy(*order).select(feature_json), path)
    else:
        write_json_document(
            valid_features,
            feature_json,
            order,
            path,
            COLLECTION_PREFIX,
            COLLECTION_SUFFIX,
        )


def write_feature_lines(lines: DataFrame, path: str) -> None:
    """Write a column of JSON-encoded features to a directory, overwriting any existing output."""
    with replacing(lines.sparkSession, path) as staging_path:
        lines.write.text(str(staging_path))
        (staging_path / _JSON_LINES_MARKER).write_text("")
