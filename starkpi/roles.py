"""Role-based row-level security for the sales fact table.

A role filters sales by the zone stored on each sale and leaves the dimensions unfiltered. The filter
is applied before any measure, so no measure can bypass it. This only filters rows; it does not protect
the data from anyone with read access to the underlying files.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    from_json,
    lit,
    lower,
    sort_array,
    to_json,
    trim,
    try_element_at,
    when,
)

from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import stage
from starkpi.star import ROLE, Star

RoleRules = Mapping[str, Sequence[str] | None]

AREA, AUDIENCE = "area", "audience"

# Zones each role can access. None grants access to all sales, regardless of zone.
ROLE_ZONES: RoleRules = {
    "AMBA": ("AMBA",),
    "Centro": ("Centro",),
    "NOA_NEA": ("NOA", "NEA"),
    "Patagonia_Cuyo": ("Patagonia", "Cuyo"),
    "Gerencia_General": None,
}


def role_predicate(role: str, rules: RoleRules = ROLE_ZONES) -> Column:
    """Return the predicate for sales that `role` can access. Raise `ValueError` for an unknown role."""
    if role not in rules:
        raise ValueError(f"unknown role {role!r}; choose from {list(rules)}")
    zones = rules[role]
    return lit(True) if zones is None else col("zona").isin(list(zones))


def normalise_user_id(email: Column) -> Column:
    """Trim and lowercase an email address for matching against grants."""
    return lower(trim(email))


def for_role(star: Star, role: str, rules: RoleRules = ROLE_ZONES) -> Star:
    """Return the star schema filtered to the sales that `role` can access."""
    return star.replace(sales=star.sales.filter(role_predicate(role, rules)))


def for_user(
    star: Star, grants: DataFrame, user: str, rules: RoleRules = ROLE_ZONES
) -> Star:
    """Return the star schema filtered to the sales that any of the user's roles can access (none without a role)."""
    user_grants_df = grants.filter(
        (normalise_user_id(col("usuario")) == normalise_user_id(lit(user)))
        & col("rol").isin(list(rules))
    )
    # This collects at most one row per rule, and lets the resulting predicate be pushed down to the scan.
    zones_per_role = [
        rules[grant.rol] for grant in user_grants_df.select("rol").distinct().collect()
    ]
    allowed_zones = (
        None
        if None in zones_per_role
        else sorted({zone for zones in zones_per_role for zone in zones})
    )
    return for_role(star, user, {user: allowed_zones})


def explode_by_role(
    star: Star, roles: Sequence[str] | None = None, rules: RoleRules = ROLE_ZONES
) -> Star:
    """Explode each sale into one row per role (`rol`) that can access it.

    Measures over the result are computed per role in a single pass over the sales.
    """
    roles = tuple(dict.fromkeys(rules if roles is None else roles))
    if not roles:
        raise ValueError("name at least one role")
    allowed_roles = array(*[when(role_predicate(role, rules), role) for role in roles])
    sales_df = star.sales.withColumn(ROLE, explode(allowed_roles)).filter(
        col(ROLE).isNotNull()
    )
    roles_df = sales_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(roles))).alias(ROLE)
    )
    return Star(star.replace(sales=sales_df).table, roles_df)


def lookup_by_role(values_by_role: Mapping[str, list], element_type: str) -> Column:
    """Look up the row's `rol` in `values_by_role`, returning its array or null if there is no entry."""
    return try_element_at(
        from_json(
            lit(json.dumps(values_by_role)), f"map<string,array<{element_type}>>"
        ),
        col(ROLE),
    )


def area(rules: RoleRules) -> Column:
    """Return a sale's area id: the 1-based index of its zone among those in `rules`, or 0 if unlisted or null."""
    referenced_zones = lit(_get_referenced_zones(rules)).cast("array<string>")
    return (
        coalesce(array_position(referenced_zones, col("zona")), lit(0))
        .cast("int")
        .alias(AREA)
    )


def roles_by_area(rules: RoleRules) -> Column:
    """Return an array, indexed by area id, of the roles that can access each area."""
    area_zones = [None, *_get_referenced_zones(rules)]
    allowed_roles = [
        [role for role, zones in rules.items() if zones is None or zone in zones]
        for zone in area_zones
    ]
    return from_json(lit(json.dumps(allowed_roles)), "array<array<string>>")


def resolve_user_audiences(
    grants: DataFrame, rules: RoleRules = ROLE_ZONES
) -> DataFrame:
    """Return each `usuario` with their known roles (`held`) and `AUDIENCE`, a JSON array of accessible area ids.

    Users in the same audience can access the same sales, whichever roles grant that access. Any number of roles is allowed.
    """
    area_id_by_zone = {
        zone: area_id
        for area_id, zone in enumerate([None, *_get_referenced_zones(rules)])
    }
    areas_by_role = {
        role: [
            area_id_by_zone[zone]
            for zone in (area_id_by_zone if zones is None else zones)
        ]
        for role, zones in rules.items()
    }
    user_areas_df = grants.select(
        normalise_user_id(col("usuario")).alias("usuario"),
        ROLE,
        lookup_by_role(areas_by_role, "int").alias("areas"),
    )
    allowed_areas = sort_array(array_distinct(flatten(collect_set("areas"))))
    return user_areas_df.groupBy("usuario").agg(
        sort_array(collect_set(when(col("areas").isNotNull(), col(ROLE)))).alias(
            "held"
        ),
        to_json(allowed_areas).alias(AUDIENCE),
    )


def explode_audience_areas(users: DataFrame) -> DataFrame:
    """Return one row per distinct audience and accessible `AREA`, given the output of `resolve_user_audiences`."""
    exploded_area = explode(from_json(AUDIENCE, "array<int>")).alias(AREA)
    return stage(users.select(AUDIENCE).distinct().select(AUDIENCE, exploded_area))


def explode_by_audience(
    star: Star, users: DataFrame, rules: RoleRules = ROLE_ZONES
) -> Star:
    """Apply the `for_user` filter for all users from `resolve_user_audiences` at once, treating each audience as a role."""
    sales_df = join_dimensions(
        star.sales.select("*", area(rules)),
        {AREA: explode_audience_areas(users).toDF(ROLE, AREA)},
        "inner",
    )
    return Star(
        star.replace(sales=sales_df.drop(AREA)).table,
        users.select(col(AUDIENCE).alias(ROLE)).distinct(),
    )


def _get_referenced_zones(rules: RoleRules) -> list[str]:
    return sorted({zone for zones in rules.values() for zone in zones or ()})
