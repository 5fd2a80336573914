"""Reelmart: a film-catalogue data mart on Spark, from raw CSV uploads to a star schema and its reports."""

from reelmart.plans.build import build_from_csv, build_from_tables
from reelmart.plans.dashboard import publish_dashboard
from reelmart.plans.refresh import refresh_star
from reelmart.session import build_session
from reelmart.sources.catalogue import Catalogue, Deliveries
from reelmart.sources.csv_source import CsvFormat, CsvSource
from reelmart.sources.loading import OnBadLine, load_uploads
from reelmart.star.dimensions import Grain
from reelmart.storage.warehouse import Warehouse, WarehouseError

__version__ = "0.2.0"

__all__ = [
    "Catalogue",
    "CsvFormat",
    "CsvSource",
    "Deliveries",
    "Grain",
    "OnBadLine",
    "Warehouse",
    "WarehouseError",
    "build_from_csv",
    "build_from_tables",
    "build_session",
    "load_uploads",
    "publish_dashboard",
    "refresh_star",
]
