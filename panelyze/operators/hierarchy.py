"""Operators over the place hierarchy and the name-to-code dictionary.

``places`` is a tree: every place points to its parent (the country has
none).  Lookups that a remote graph service would answer one call at a time
(children of a place, names of ids) are joins here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyze.functions import first_name, trimmed
from panelyze.session import materialize

# Which parent type each place type must sit under.
EXPECTED_PARENT_TYPE = {
    "State": "Country",
    "Territory": "Country",
    "County": "State",
    "City": "County",
}


def places_in(places: DataFrame, parents: Sequence[str], place_type: str) -> DataFrame:
    """Places of ``place_type`` directly inside any of ``parents``."""
    return (places
            .where(F.col("parent_id").isin(*parents) & (F.col("place_type") == place_type))
            .select("place_id", "parent_id"))


def places_of_type_under(places: DataFrame, place_type: str, parent_type: str) -> DataFrame:
    """Places of one type whose parent is a place of another type."""
    parents = (places.where(F.col("place_type") == parent_type)
               .select(F.col("place_id").alias("parent_id")))
    return (places.where(F.col("place_type") == place_type)
            .join(parents, "parent_id", "left_semi"))


def display_names(places: DataFrame) -> DataFrame:
    """place_id with its display name (``entity``) and the length of its name list."""
    return places.select("place_id", first_name("names").alias("entity"),
                         F.size("names").alias("n_names"), "place_type")


def descendants(places: DataFrame) -> DataFrame:
    """Every (ancestor, descendant, depth) pair of the hierarchy.

    Walks down one level per step: the pairs found at depth d are joined to
    the parent-child edges to give depth d + 1.  The number of steps is the
    height of the tree (a handful of levels), not the number of places; each
    level is written once as a table in the checkpoint folder, so the plan
    stays short and a lost executor only recomputes the current level.  A
    parent id that is not itself a place starts no pair.  A place below itself
    is a cycle, which would never end, and raises an error.
    """
    edges = (places.where(F.col("parent_id").isNotNull())
             .select(F.col("parent_id").alias("_parent"), F.col("place_id").alias("_child")))
    known = places.select(F.col("place_id").alias("_parent"))
    level = (edges.join(known, "_parent", "left_semi")
             .select(F.col("_parent").alias("ancestor_id"),
                     F.col("_child").alias("descendant_id"),
                     F.lit(1).alias("depth")))
    level = materialize(level, "hierarchy_level")
    found = [level]
    while True:
        if not level.where("ancestor_id = descendant_id").isEmpty():
            raise ValueError("the hierarchy has a cycle: a place lies below itself")
        level = materialize(
            level.join(edges, level["descendant_id"] == edges["_parent"])
            .select("ancestor_id", F.col("_child").alias("descendant_id"), (F.col("depth") + 1).alias("depth")),
            "hierarchy_level")
        if level.isEmpty():
            break
        found.append(level)
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def observed_place_names(observations: DataFrame, places: DataFrame) -> DataFrame:
    """Each observed place id with its display name, name count and type.

    Ids missing from ``places`` are kept with NULLs.
    """
    observed = observations.select("place_id").distinct()
    return (observed.join(display_names(places), "place_id", "left")
            .select("place_id", "entity", "n_names", "place_type"))


def shared_place_names(places: DataFrame) -> DataFrame:
    """Display names held by two or more places, with the sorted place ids."""
    named = places.select("place_id", first_name("names").alias("entity")) \
                  .where(F.col("entity").isNotNull())
    # Count first (partial aggregation); collect ids only for the shared names.
    shared = (named.groupBy("entity").agg(F.count(F.lit(1)).alias("n_places"))
              .where(F.col("n_places") >= 2))
    ids = (named.join(shared.select("entity"), "entity", "left_semi")
           .groupBy("entity").agg(F.array_sort(F.collect_list("place_id")).alias("place_ids")))
    return shared.join(ids, "entity").select("entity", "n_places", "place_ids")


def unmatched_codes(places: DataFrame, codes: DataFrame) -> DataFrame:
    """States and territories without a code, and codes naming no such place."""
    regions = (places.where(F.col("place_type").isin("State", "Territory"))
               .select("place_id", first_name("names").alias("entity")))
    no_code = (regions.join(codes, "entity", "left_anti")
               .select(F.lit("no_code").alias("reason"), "place_id", "entity",
                       F.lit(None).cast("string").alias("code")))
    named = regions.where(F.col("entity").isNotNull()).select("entity")
    no_place = (codes.join(named, "entity", "left_anti")
                .select(F.lit("no_place").alias("reason"),
                        F.lit(None).cast("string").alias("place_id"), "entity", "code"))
    return no_code.unionByName(no_place)


def check_places(places: DataFrame) -> DataFrame:
    """Every place with ``reason``: the first hierarchy rule it breaks, or NULL.

    Rules, in order: missing_parent, unknown_parent, wrong_nesting, no_name,
    padded_name.
    """
    parents = places.select(F.col("place_id").alias("_pid"),
                            F.col("place_type").alias("_parent_type"))
    joined = places.join(parents, places["parent_id"] == parents["_pid"], "left")
    expected = F.create_map(*[x for kv in EXPECTED_PARENT_TYPE.items() for x in map(F.lit, kv)])
    expected_parent = F.try_element_at(expected, F.col("place_type"))
    name = first_name("names")
    reason = (F.when(F.col("parent_id").isNull() & ~F.coalesce(F.col("place_type") == "Country", F.lit(False)),
                     "missing_parent")
              .when(F.col("parent_id").isNotNull() & F.col("_pid").isNull(), "unknown_parent")
              .when(F.col("parent_id").isNotNull()
                    & ~F.coalesce(F.col("_parent_type") == expected_parent, F.lit(False)),
                    "wrong_nesting")
              .when(F.coalesce(F.size("names"), F.lit(-1)) <= 0, "no_name")
              .when(name != trimmed(name), "padded_name"))
    return joined.select("place_id", "place_type", "parent_id", reason.alias("reason"))


def validate_places(places: DataFrame) -> DataFrame:
    """Places that break a hierarchy rule, with the first broken rule."""
    return check_places(places).where(F.col("reason").isNotNull())
