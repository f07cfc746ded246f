"""Table layout and the pipelines that write it."""
from repopulse.plans.warehouse import TABLES, Table, Warehouse

__all__ = ["TABLES", "Table", "Warehouse"]
