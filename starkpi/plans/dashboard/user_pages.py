"""Build a full dashboard page for many users under row-level security.

The page is evaluated once per audience (a distinct set of zones visible to some user) rather than once per
user. Sales are pre-aggregated before being exploded by audience.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from starkpi.measures import Measure, evaluate
from starkpi.measures import catalog as m
from starkpi.measures.context import LEVEL_COLUMN, EvaluationContext
from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import stage, stage_with_cleanup
from starkpi.plans.dashboard.pages import HEADLINE_CARDS
from starkpi.roles import (
    AUDIENCE,
    ROLE_ZONES,
    RoleRules,
    explode_by_audience,
    resolve_user_audiences,
    normalise_user_id,
)
from starkpi.star import ROLE, Star

TOTAL_LEVEL = "total"


@dataclass(frozen=True)
class Page:
    """Definition of a dashboard page as a single table.

    `measures` are evaluated for the grand total and for each named grouping in `levels`. `grain` lists the
    sales columns that they require.
    """

    measures: Sequence[Measure]
    levels: Mapping[str, Sequence[str]]
    grain: Sequence[str]


PAGES = {
    "summary": Page(
        [*HEADLINE_CARDS, m.SALES_LAST_YEAR, m.YOY_GROWTH],
        {
            "anio": ["calendar.anio"],
            "mes": ["calendar.anio", "calendar.anio_mes"],
            "categoria": ["products.categoria"],
            "zona": ["agents.zona"],
        },
        ["fecha", "id_cliente", "id_producto", "id_agente"],
    ),
    "agents": Page(
        [
            m.TOTAL_SALES,
            m.AVERAGE_MONTHLY_SALES,
            m.MONTHLY_TARGET,
            m.TARGET_ATTAINMENT,
            m.AGENT_RANK,
        ],
        {"nombre": ["agents.nombre"], "zona": ["agents.nombre", "agents.zona"]},
        ["id_agente"],
    ),
    "products": Page(
        [m.TOTAL_SALES, m.MARGIN_RATE],
        {
            "categoria": ["products.categoria"],
            "subcategoria": ["products.categoria", "products.subcategoria"],
            "producto": [
                "products.categoria",
                "products.id_producto",
                "products.nombre",
                "products.precio_lista",
            ],
        },
        ["id_producto"],
    ),
    "customers": Page(
        [
            m.TOTAL_SALES,
            m.UNIQUE_CUSTOMERS,
            m.AVERAGE_TICKET,
            m.AVERAGE_CUSTOMER_VALUE,
            m.CANCELLATION_RATE,
        ],
        {
            "segmento": ["customers.segmento"],
            "region": ["customers.region"],
            "detalle": ["customers.segmento", "customers.region"],
        },
        ["id_cliente"],
    ),
    "trends": Page(
        [m.SALES_YTD, m.SALES_YTD_LAST_YEAR, m.YTD_GROWTH, m.MOM_GROWTH, m.YOY_GROWTH],
        {"anio": ["calendar.anio"], "mes": ["calendar.anio", "calendar.anio_mes"]},
        ["fecha"],
    ),
}


def build_page_for_users(
    star: Star,
    grants: DataFrame,
    page: str = "customers",
    users: Sequence[str] | None = None,
    rules: RoleRules = ROLE_ZONES,
) -> DataFrame:
    """Return one row per `usuario` and `page` cell that has a visible sale or a non-null measure.

    `nivel` is the cell's grouping level. A sale is counted once per user, however many of their roles grant
    access to it. Users with no visible sales, including those in `users` with no grants, still get the total row.
    """
    if page not in PAGES:
        raise ValueError(f"unknown page {page!r}; choose from {list(PAGES)}")
    if users is not None:
        requested_users = grants.sparkSession.range(1).select(
            explode(lit(list(users)).cast("array<string>")).alias("named")
        )
        join_condition = normalise_user_id(col("named")) == normalise_user_id(
            col("usuario")
        )
        grants = requested_users.join(grants, join_condition, "left").select(
            col("named").alias("usuario"), ROLE
        )
    user_audiences = stage(resolve_user_audiences(grants, rules).drop("held"))
    cells = stage_with_cleanup(
        lambda: _evaluate_page_by_audience(star, user_audiences, PAGES[page], rules)
    )
    return (
        join_dimensions(user_audiences, {AUDIENCE: cells})
        .drop(AUDIENCE)
        .fillna({"nivel": TOTAL_LEVEL})
    )


def _evaluate_page_by_audience(
    star: Star, user_audiences: DataFrame, page: Page, rules: RoleRules
) -> DataFrame:
    audience_star = explode_by_audience(
        star.replace(sales=stage(star.summarised(*page.grain).sales)),
        user_audiences,
        rules,
    )
    levels = {TOTAL_LEVEL: [], **page.levels}
    group_by = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )
    # Include a row count to retain cells whose sales all have a status that the other measures exclude.
    cells = evaluate(
        audience_star,
        [*page.measures, m.VISIBLE_ROWS],
        group_by,
        totals=list(levels.values()),
    )
    context = EvaluationContext.of(star, group_by, levels=list(levels.values()))
    level_labels = [
        when(col(LEVEL_COLUMN) == context.level_id(level), name)
        for name, level in zip(levels, context.levels)
    ]
    labelled_cells = cells.withColumn(LEVEL_COLUMN, coalesce(*level_labels)).drop(
        m.VISIBLE_ROWS.name
    )
    return labelled_cells.withColumnsRenamed({ROLE: AUDIENCE, LEVEL_COLUMN: "nivel"})
