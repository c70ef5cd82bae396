"""Row-level security: extracts, KPIs and grant audits by role and user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    collect_list,
    count,
    explode,
    size,
    sort_array,
    when,
)

from starkpi.functions.numbers import as_money, zero_if_null
from starkpi.measures import catalog as m
from starkpi.measures import evaluate
from starkpi.operators.joins import join_dimensions, union_by_name
from starkpi.operators.materialize import stage
from starkpi.roles import (
    AREA,
    AUDIENCE,
    ROLE_ZONES,
    RoleRules,
    area,
    explode_audience_areas,
    lookup_by_role,
    explode_by_role,
    resolve_user_audiences,
    normalise_user_id,
)
from starkpi.schema import COMPLETED, SALES
from starkpi.sources.parquet import publish_by_role
from starkpi.star import Star


def write_role_extracts(
    star: Star,
    output: str,
    roles: Sequence[str] | None = None,
    rules: RoleRules = ROLE_ZONES,
) -> DataFrame:
    """Overwrite the extracts under `output` with one sales directory per role and return the combined extracts."""
    roles = list(rules if roles is None else roles)
    return publish_by_role(
        explode_by_role(star, roles, rules).sales, output, SALES.name, roles
    )


def compute_agent_attainment_by_role(
    star: Star, rules: RoleRules = ROLE_ZONES
) -> DataFrame:
    """Compute target attainment by role and agent name. Sales are filtered by role; targets are not."""
    star_by_role = explode_by_role(star.summarised("id_agente"), rules=rules)
    return evaluate(
        star_by_role,
        [m.TOTAL_SALES, m.MONTHLY_TARGET, m.TARGET_ATTAINMENT, m.AGENT_RANK],
        ["agents.nombre"],
    )


def compute_user_visible_kpis(
    star: Star, grants: DataFrame, rules: RoleRules = ROLE_ZONES
) -> DataFrame:
    """Return each user's count of known roles and the rows, revenue and customers visible through any of them.

    Users are never joined directly to sales. Both are reduced to sets of areas, and each audience sums the
    totals of the sets that overlap its own.
    """
    users = stage(resolve_user_audiences(grants, rules))
    metric_cols = ["rows", "revenue", "customers"]
    area_totals = stage(
        _aggregate_by_area_set(star, rules).withColumn(AREA, explode("areas"))
    )
    visible = (
        join_dimensions(area_totals, {AREA: explode_audience_areas(users)}, "inner")
        .drop(AREA)
        .distinct()
    )
    audience_totals = stage(
        visible.groupBy(AUDIENCE).agg(
            *[F.sum(metric).alias(metric) for metric in metric_cols]
        )
    )
    return join_dimensions(users, {AUDIENCE: audience_totals}).select(
        "usuario",
        size("held").alias("roles"),
        zero_if_null("rows").alias("filas_visibles"),
        as_money("revenue").alias("total_ventas"),
        col("customers").alias("clientes_unicos"),
    )


def audit_grants(grants: DataFrame, rules: RoleRules = ROLE_ZONES) -> DataFrame:
    """Return the grants to clean up, one row per user and role, with the row count and first matching finding.

    A grant is flagged if its role is not in `rules` ('desconocido'), another of the user's roles has a strict
    superset of its access ('redundante'), or it is duplicated ('repetido'). None of these extends the user's access.
    """

    def is_broader(other: str, role: str) -> bool:
        return rules[role] is not None and (
            rules[other] is None or set(rules[other]) > set(rules[role])
        )

    broader_roles = lookup_by_role(
        {role: [other for other in rules if is_broader(other, role)] for role in rules},
        "string",
    )
    finding = (
        when(broader_roles.isNull(), "desconocido")
        .when(arrays_overlap(broader_roles, "held"), "redundante")
        .when(col("filas") > 1, "repetido")
    )
    grant_counts = grants.groupBy(
        normalise_user_id(col("usuario")).alias("usuario"), "rol"
    ).agg(count("*").alias("filas"))
    audited = grant_counts.join(
        resolve_user_audiences(grants, rules), "usuario"
    ).select(*grant_counts.columns, finding.alias("hallazgo"))
    return audited.dropna(subset="hallazgo")


def _aggregate_by_area_set(star: Star, rules: RoleRules) -> DataFrame:
    """Aggregate row counts and revenue per area, and count customers by the exact set of `areas` they bought in."""
    revenue = F.sum(when(col("estado") == COMPLETED, col("monto_total"))).alias(
        "revenue"
    )
    area_sales = star.sales.groupBy(area(rules)).agg(count("*").alias("rows"), revenue)
    customer_areas = star.completed().select("id_cliente", area(rules)).distinct()
    area_sets = customer_areas.groupBy("id_cliente").agg(
        sort_array(collect_list(AREA)).alias("areas")
    )
    customer_counts = area_sets.groupBy("areas").agg(count("*").alias("customers"))
    return union_by_name(
        [
            area_sales.select(array(AREA).alias("areas"), "rows", "revenue"),
            customer_counts,
        ]
    )
