"""Sales analytics on a star schema, written for PySpark."""

from starkpi.measures import Between, evaluate
from starkpi.roles import for_role, for_user
from starkpi.sources.parquet import read_star, write_star
from starkpi.star import Star

__all__ = [
    "Between",
    "Star",
    "evaluate",
    "for_role",
    "for_user",
    "read_star",
    "write_star",
]
