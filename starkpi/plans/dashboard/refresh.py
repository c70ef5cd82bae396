"""The full refresh: every page dataset for every role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc

from starkpi.measures import evaluate
from starkpi.measures.catalog import UNIQUE_CUSTOMERS
from starkpi.operators.materialize import stage
from starkpi.plans.dashboard import pages
from starkpi.plans.quality.keys import check_calendar, check_keys
from starkpi.roles import ROLE_ZONES, RoleRules, explode_by_role
from starkpi.schema import DIMENSIONS
from starkpi.session import run_in_parallel
from starkpi.sources.parquet import publish_by_role
from starkpi.star import ROLE, Star

# The datasets that can be computed from a summary of the sales by each of their links.
_DATASETS_BY_JOIN_KEY = {
    "id_agente": [*pages.PAGES["agents"], pages.sales_by_zone],
    "id_cliente": pages.PAGES["customers"],
    "id_producto": [
        pages.yearly_summary,
        pages.sales_by_category,
        *pages.PAGES["products"],
    ],
    "fecha": [pages.sales_trend, *pages.PAGES["trends"]],
}


def refresh_dashboard(
    star: Star, output: str, rules: RoleRules = ROLE_ZONES
) -> dict[str, DataFrame]:
    """Check the model, replace all datasets under `output`, and return the stored ones by name.

    The sales are read once per link. Each dataset is computed from those summaries, once for all roles, and
    stored with a folder per role. Nothing is written if a dimension's key is broken or the calendar is not
    a proper date table.
    """
    star = Star.of(**star.tables())
    spark = star.sales.sparkSession
    check_keys(
        {
            table.name: star.table(name).select(table.key)
            for name, table in DIMENSIONS.items()
        }
    )
    check_calendar(star.calendar)

    def summarise(link: str) -> Star:
        # A summary keeps each sale's zone, so roles restrict it exactly as they restrict the sales.
        return explode_by_role(
            star.replace(sales=stage(_aggregate_by_join_key(star, link))), rules=rules
        )

    summaries = dict(
        zip(
            _DATASETS_BY_JOIN_KEY,
            run_in_parallel(spark, summarise, _DATASETS_BY_JOIN_KEY),
        )
    )
    sources = {
        dataset: summaries[link]
        for link, datasets in _DATASETS_BY_JOIN_KEY.items()
        for dataset in datasets
    }

    def refresh(dataset: pages.Dataset) -> tuple[str, DataFrame]:
        rows = (
            _build_headline_cards(summaries)
            if dataset is pages.executive_kpis
            else dataset(sources[dataset], None)
        )
        return dataset.__name__, publish_by_role(
            rows, output, dataset.__name__, list(rules)
        )

    return dict(run_in_parallel(spark, refresh, [pages.executive_kpis, *sources]))


def _aggregate_by_join_key(star: Star, link: str) -> DataFrame:
    """The sales summed by one link. Products also keep enough of the date to give each year's margin."""
    if link != "id_producto":
        return star.summarised(link).sales
    first, last = star.calendar.agg(F.min("fecha"), F.max("fecha")).first()
    if first and (first.month, first.day, last.month, last.day) == (1, 1, 12, 31):
        star = star.with_column("sales", "fecha", trunc("fecha", "year"))
    return star.summarised(link, "fecha").sales


def _build_headline_cards(summaries: dict[str, Star]) -> DataFrame:
    """The one dataset that needs two links: products for the margin, and customers to count them."""
    amounts = [card for card in pages.HEADLINE_CARDS if card is not UNIQUE_CUSTOMERS]
    buyers = evaluate(summaries["id_cliente"], [UNIQUE_CUSTOMERS])
    return evaluate(summaries["id_producto"], amounts, keep_empty=True).join(
        buyers, ROLE, "left"
    )
