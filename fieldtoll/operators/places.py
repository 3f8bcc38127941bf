"""Place resolution: municipality aliases and geographic codes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from fieldtoll.core.columns import derive
from fieldtoll.core.distribution import prepare_lookup_side
from fieldtoll.core.workspace import checkpoint
from fieldtoll.functions.measures import to_aliased_columns
from fieldtoll.functions.text import label, null_if_in, trim_whitespace
from fieldtoll.operators.ranking import first_per_key, last_per_key
from fieldtoll.schemas import PLACE_COLUMNS

Cleaner = Callable[[str], str]


def build_alias_lookup(aliases: DataFrame, clean: Cleaner = label) -> DataFrame:
    """Map each cleaned `variant` to one `canonical` name, keeping the last of any duplicates."""
    cleaned = aliases.select(
        "alias_no",
        *to_aliased_columns(
            variant=clean("variant_name"), canonical=clean("canonical_name")
        ),
    )
    return last_per_key(cleaned, ["variant"], ["alias_no"]).drop("alias_no")


def build_place_lookup(lookup: DataFrame, clean: Cleaner = label) -> DataFrame:
    """Map each cleaned place to the `psgc_code` of its first entry, even if that code is null."""
    cleaned = lookup.select(
        "line_no",
        *to_aliased_columns(
            province=clean("province_name"),
            municipality=clean("municipality_name"),
            psgc_code=null_if_in(trim_whitespace("psgc_code"), ""),
        ),
    )
    return first_per_key(cleaned, PLACE_COLUMNS, ["line_no"]).drop("line_no")


def normalize_places(
    df: DataFrame, aliases: DataFrame, clean: Cleaner = label
) -> DataFrame:
    """Clean both place names, then resolve municipality aliases by one hop, ignoring province."""
    alias_lookup = prepare_lookup_side(build_alias_lookup(aliases, clean))
    return (
        derive(df, {name: clean(name) for name in PLACE_COLUMNS})
        .join(alias_lookup, expr("municipality = variant"), "left")
        .withColumn(
            "municipality", expr("if(variant IS NULL, municipality, canonical)")
        )
        .drop("variant", "canonical")
    )


def attach_codes(
    df: DataFrame, lookup: DataFrame | None, clean: Cleaner = label
) -> DataFrame:
    """Look up `psgc_code` by normalized place names; null if unmatched or `lookup` is None."""
    if lookup is None:
        return df.withColumn("psgc_code", lit(None).cast("string"))
    code_lookup = prepare_lookup_side(build_place_lookup(lookup, clean))
    return df.drop("psgc_code").join(code_lookup, list(PLACE_COLUMNS), "left")


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each `variant` transitively to its `current_name` and count the `hops` to it.

    If the chain leads into a cycle, both are null and `circular` is true. Each iteration self-joins
    the chains, doubling the distance covered (pointer jumping). An unresolved acyclic chain always
    resolves at least one name per iteration, so once progress stops, only cyclic chains remain.
    """
    edges = build_alias_lookup(aliases).filter("variant != canonical")
    non_terminal_names = edges.select(
        col("variant").alias("canonical"), lit(False).alias("ended")
    )
    chains = checkpoint(
        edges.join(non_terminal_names, "canonical", "left").select(
            "variant", "canonical", lit(1).alias("hops"), isnull("ended").alias("ended")
        )
    )
    unresolved_count = chains.filter("NOT ended").count()
    prev_count = None
    while unresolved_count not in (0, prev_count):
        join_condition = col("near.canonical") == col("far.variant")
        chains = checkpoint(
            chains.alias("near")
            .join(chains.alias("far"), join_condition, "left")
            .selectExpr(
                "near.variant",
                "coalesce(far.canonical, near.canonical) AS canonical",
                "near.hops + coalesce(far.hops, 0) AS hops",
                "coalesce(far.ended, true) AS ended",
            )
        )
        unresolved_count, prev_count = (
            chains.filter("NOT ended").count(),
            unresolved_count,
        )
    return chains.selectExpr(
        "variant",
        "if(ended, canonical, NULL) AS current_name",
        "if(ended, hops, NULL) AS hops",
        "NOT ended AS circular",
    )


def resolve_current_municipalities(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the rows whose cleaned municipality has an alias, joined to its resolved name."""
    chains = resolve_alias_chains(aliases).withColumnRenamed("variant", "municipality")
    cleaned = derive(df, {"municipality": label("municipality")})
    return cleaned.join(prepare_lookup_side(chains), "municipality")
