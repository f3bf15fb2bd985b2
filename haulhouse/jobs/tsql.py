"""Gold compatibility views for analysts migrating queries from a T-SQL warehouse."""

from datetime import date, datetime

from pyspark.sql.functions import col

from haulhouse.jobs import gold
from haulhouse.lakehouse import Lakehouse


def register_views(
    lake: Lakehouse, current_time: datetime, load_date: date | None = None
) -> None:
    """Register Gold views for T-SQL queries: booleans are cast to 0 or 1, and GETDATE() returns `current_time`.

    Queries are not translated, so syntax that Spark SQL does not support, such as TOP, must still be rewritten.
    """
    for name, table in gold.register_views(lake, load_date).items():
        columns = [
            col(column).cast("tinyint") if dtype == "boolean" else column
            for column, dtype in table.dtypes
        ]
        table.select(columns).createOrReplaceTempView(name)
    lake.spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION getdate() RETURN TIMESTAMP_NTZ '{current_time.isoformat()}'"
    )
