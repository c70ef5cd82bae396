"""Headline KPIs and period measures for every saved view (a combination of role and slicer filters).

Joining sales to views would multiply the row count by the number of views. Instead, each calendar, agent
and product row is tagged with a bitset of the views whose filters it matches. A sale's visibility is the
bitwise AND of its bitsets, so one scan of the sales covers a block of up to `MAX_BITS` views.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_max,
    array_min,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    grouping,
    lit,
    posexplode,
    size,
    struct,
    transform,
    trunc,
    when,
)

from starkpi.functions.bitsets import MAX_BITS, bitset_where
from starkpi.functions.dates import month_start
from starkpi.functions.numbers import null_if_zero, as_money, ratio
from starkpi.measures import catalog as m
from starkpi.operators.joins import join_dimensions, union_by_name
from starkpi.operators.materialize import checkpoint_eagerly
from starkpi.roles import ROLE_ZONES, RoleRules, area, roles_by_area
from starkpi.schema import DIMENSIONS
from starkpi.star import Star

_SUM_COLUMNS = ["revenue", "customers", "months", "target_sum", "targets"]


def _matches_selection(values: Column, column: str) -> Column:
    return values.isNull() | (size(values) == 0) | array_contains(values, col(column))


def _calendar_predicate(view: Column) -> Column:
    month = col("anio_mes")
    started = view.mes_desde.isNull() | (month >= view.mes_desde)
    not_ended = view.mes_hasta.isNull() | (month <= view.mes_hasta)
    return (
        started
        & not_ended
        & _matches_selection(view.anios, "anio")
        & _matches_selection(view.trimestres, "trimestre_label")
    )


def _agent_predicate(view: Column) -> Column:
    return _matches_selection(view.zonas, "zona") & _matches_selection(
        view.gerentes, "gerente"
    )


def _product_predicate(view: Column) -> Column:
    return _matches_selection(view.categorias, "categoria")


_DIMENSION_PREDICATES = {
    "calendar": _calendar_predicate,
    "agents": _agent_predicate,
    "products": _product_predicate,
}


def compute_saved_view_kpis(
    star: Star, views: DataFrame, rules: RoleRules = ROLE_ZONES
) -> DataFrame:
    """Compute revenue, customers, monthly average, target and attainment per view. An unknown role sees no sales."""
    block_totals = [
        _aggregate_block_totals(star, block, rules)
        for block in _split_into_blocks(views)
    ]
    avg_monthly_sales = ratio("revenue", "months")
    avg_target = ratio("target_sum", "targets")
    return union_by_name(block_totals).select(
        "id_vista",
        as_money("revenue").alias("total_ventas"),
        null_if_zero("customers").alias("clientes_unicos"),
        avg_monthly_sales.alias("ventas_prom_mensual"),
        avg_target.alias("target_mensual"),
        ratio(avg_monthly_sales, avg_target).alias("cumplimiento"),
    )


def compute_sliced_period_measures(
    star: Star, views: DataFrame, rules: RoleRules = ROLE_ZONES
) -> DataFrame:
    """Compute the period measures by view and selected month, plus a total row per view with a null month.

    Calendar slicers only determine the output cells and always select whole months. A measure's period can
    still include months that they filter out.
    """
    cells = union_by_name(
        _cells_with_monthly_revenue(star, block, rules)
        for block in _split_into_blocks(views)
    )
    month = col("month")
    first_month = array_min("shown")
    last_month = array_max("shown")
    month_next_year = add_months(month, 12)
    period_filters = {
        m.TOTAL_SALES: array_contains("shown", month),
        m.SALES_MTD: month == last_month,
        m.SALES_QTD: month.between(trunc(last_month, "quarter"), last_month),
        m.SALES_YTD: month.between(trunc(last_month, "year"), last_month),
        m.SALES_PREVIOUS_MONTH: add_months(month, 1) == first_month,
        m.SALES_LAST_YEAR: array_contains("shown", month_next_year),
        m.SALES_YTD_LAST_YEAR: month_next_year.between(
            trunc(last_month, "year"), last_month
        ),
    }
    sums = [
        as_money(F.sum(when(in_period, col("revenue")))).alias(measure.name)
        for measure, in_period in period_filters.items()
    ]
    growth_columns = {
        measure.name: measure.function(
            *[col(input_measure.name) for input_measure in measure.inputs]
        )
        for measure in (m.MOM_GROWTH, m.YOY_GROWTH, m.YTD_GROWTH)
    }
    return cells.groupBy("id_vista", "anio_mes").agg(*sums).withColumns(growth_columns)


def _split_into_blocks(views: DataFrame) -> Iterator[DataFrame]:
    """Yield single-row DataFrames, each with up to `MAX_BITS` views in its `block` array column."""
    for start in range(0, max(views.count(), 1), MAX_BITS):
        block = views.orderBy("id_vista").offset(start).limit(MAX_BITS)
        yield checkpoint_eagerly(block.agg(collect_list(struct("*")).alias("block")))


def _marked(star: Star, block: DataFrame, dim_name: str) -> DataFrame:
    """Return a dimension with a `views` bitset of the views whose filters each row matches."""
    dim_df = star.table(dim_name).withColumn("block", block.scalar())
    return dim_df.withColumn(
        "views", bitset_where("block", _DIMENSION_PREDICATES[dim_name])
    )


def _explode_views(df: DataFrame, block: DataFrame) -> DataFrame:
    """Explode each row into one row per `id_vista` in its `views` bitset."""
    indexed_views = posexplode("block.id_vista").alias("position", "id_vista")
    return (
        df.withColumn("block", block.scalar())
        .select("*", indexed_views)
        .filter(bit_get("views", "position") == 1)
    )


def _cells_with_monthly_revenue(
    star: Star, block: DataFrame, rules: RoleRules
) -> DataFrame:
    """Return each output cell and its selected months (`shown`), left-joined to its view's `revenue` by `month`."""
    tagged_dims = {name: _marked(star, block, name) for name in ("agents", "products")}
    dated_sales = _tag_sales_with_views(star, block, tagged_dims, rules).join(
        broadcast(star.calendar), "fecha", "left_semi"
    )
    revenue = dated_sales.groupBy(
        col("seen").alias("views"), month_start("fecha").alias("month")
    )
    revenue = _explode_views(revenue.agg(F.sum("monto_total").alias("revenue")), block)
    revenue = revenue.groupBy("id_vista", "month").agg(
        F.sum("revenue").alias("revenue")
    )

    months = _marked(star, block, "calendar").select(
        "views", "anio_mes", month_start("fecha").alias("month")
    )
    months = _explode_views(months.distinct(), block).select(
        "id_vista", "anio_mes", "month"
    )
    view_ids = block.select(explode("block.id_vista").alias("id_vista"))
    cells = union_by_name([months, months.drop("anio_mes"), view_ids]).groupBy(
        "id_vista", "anio_mes"
    )
    return cells.agg(collect_list("month").alias("shown")).join(
        revenue, "id_vista", "left"
    )


def _aggregate_block_totals(
    star: Star, block: DataFrame, rules: RoleRules
) -> DataFrame:
    """Compute the additive KPI components for each view in a block, pre-aggregating by `views` bitset."""
    tagged_dims = {name: _marked(star, block, name) for name in _DIMENSION_PREDICATES}
    is_customer_level = grouping("id_cliente") == 0
    components = [
        _tag_sales_with_views(star, block, tagged_dims, rules)
        .withColumn("views", col("seen"))
        .groupingSets([[col("seen")], [col("id_cliente")]], "seen", "id_cliente")
        .agg(
            bit_or("views").alias("views"),
            when(~is_customer_level, F.sum("monto_total")).alias("revenue"),
            when(is_customer_level, 1).alias("customers"),
        ),
        tagged_dims["calendar"]
        .groupBy("anio_mes")
        .agg(bit_or("views").alias("views"), lit(1).alias("months")),
        tagged_dims["agents"]
        .dropna(subset="target_mensual")
        .select(
            "views", col("target_mensual").alias("target_sum"), lit(1).alias("targets")
        ),
        # -1 has all bits set, so every view gets a row even if nothing matches its filters.
        block.select(lit(-1).cast("bigint").alias("views")),
    ]
    sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    return (
        _explode_views(union_by_name(components).groupBy("views").agg(*sums), block)
        .groupBy("id_vista")
        .agg(*sums)
    )


def _tag_sales_with_views(
    star: Star, block: DataFrame, tagged_dims: dict[str, DataFrame], rules: RoleRules
) -> DataFrame:
    """Return each completed sale's date, customer and amount, with a `seen` bitset of the views that include it.

    A view includes a sale if its role grants access and its filters on `tagged_dims` all match.
    """
    join_keys = {name: DIMENSIONS[name].key for name in tagged_dims}
    sales = join_dimensions(
        star.completed().select(
            "fecha", "id_agente", "id_producto", "zona", "id_cliente", "monto_total"
        ),
        {
            join_keys[name]: dim_df.select(join_keys[name], col("views").alias(name))
            for name, dim_df in tagged_dims.items()
        },
        like=star.sales,
    )

    def view_mask_for_roles(roles: Column) -> Column:
        return bitset_where("block", lambda view: array_contains(roles, view.rol))

    view_mask = get(
        block.select(transform(roles_by_area(rules), view_mask_for_roles)).scalar(),
        area(rules),
    )
    for name in tagged_dims:
        # Treat a sale with no matching dimension row as if it had joined to an all-null row.
        null_columns = {
            column: lit(None).cast(sql_type)
            for column, sql_type in DIMENSIONS[name].types.items()
        }
        unmatched_mask = (
            block.withColumns(null_columns)
            .select(bitset_where("block", _DIMENSION_PREDICATES[name]))
            .scalar()
        )
        view_mask = view_mask.bitwiseAND(coalesce(name, unmatched_mask))
    return sales.select("fecha", "id_cliente", "monto_total", view_mask.alias("seen"))
