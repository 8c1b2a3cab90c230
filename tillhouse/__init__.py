"""A Spark sales warehouse: loads invoice files into normalised tables, a star schema and reports."""

from tillhouse.session import build_session
from tillhouse.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
