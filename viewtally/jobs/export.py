"""Copy the two main tables between the warehouse and a catalog."""

from datetime import date

from pyspark.sql import DataFrame

from viewtally.sources.catalog import CatalogTable, from_published_schema
from viewtally.sources.warehouse import Warehouse


def export_days(
    warehouse: Warehouse, target: CatalogTable, first_day: date, last_day: date
) -> None:
    """Overwrite the given days of the catalog table with the warehouse's data, e.g. after a backfill or repair."""
    table = warehouse.existing(target.name)
    target.create()
    target.replace_days(
        table.read(table.days(first_day, last_day)), first_day, last_day
    )


def import_table(warehouse: Warehouse, name: str, published: DataFrame) -> None:
    """Bootstrap a warehouse table from rows in the published schema, to resume from another pipeline's output."""
    warehouse.start_from(name, from_published_schema(published, name))
