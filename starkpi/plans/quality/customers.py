"""Detect duplicate customer accounts, which split purchase history and inflate customer counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    struct,
    to_json,
    trim,
)

from starkpi.functions.text import collate_lenient
from starkpi.operators.joins import join_dimensions
from starkpi.operators.materialize import stage


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Find customers with the same name and city, ignoring case, accents and leading or trailing spaces.

    `id_principal` is the canonical account: the earliest sign-up, with ties broken by smallest id. `cuentas` is
    the group size. Customers with a null or blank name or city are excluded.
    """
    name, city = trim("nombre"), trim("ciudad")
    candidates = customers.filter((name != "") & (city != "")).withColumn(
        "spelling", to_json(array(name, city))
    )
    sort_key = struct(
        coalesce("fecha_alta", lit(date.max)).alias("since"), "id_cliente"
    )

    # Pre-aggregate by exact spelling so the expensive collated comparison only processes distinct spellings.
    spellings = candidates.groupBy("spelling", name.alias("name"), city.alias("city"))
    spellings = stage(
        spellings.agg(F.min(sort_key).alias("senior"), count("*").alias("accounts"))
    )
    spellings = spellings.withColumns(
        {"name": collate_lenient("name"), "city": collate_lenient("city")}
    )
    duplicate_groups = (
        spellings.groupBy("name", "city")
        .agg(
            F.min("senior")["id_cliente"].alias("id_principal"),
            F.sum("accounts").alias("cuentas"),
        )
        .filter(col("cuentas") > 1)
    )
    group_lookup = stage(
        spellings.join(duplicate_groups, ["name", "city"]).select(
            "spelling", "id_principal", "cuentas"
        )
    )
    matched = join_dimensions(candidates, {"spelling": group_lookup}, "inner")
    return matched.select(
        "id_cliente", "nombre", "ciudad", "fecha_alta", "id_principal", "cuentas"
    )
