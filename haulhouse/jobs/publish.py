"""Publish Gold tables with their declared types, rejecting rows that violate a constraint."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, when

from haulhouse.jobs import gold
from haulhouse.jobs.stages import run_in_parallel
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.constraints import conform
from haulhouse.operators.joins import union_with_label, lookup_join, union_all
from haulhouse.plans.serving import TABLE_DEFINITIONS, FOREIGN_KEYS


def publish(
    lake: Lakehouse, name: str, load_date: date | None = None
) -> dict[str, int]:
    """Overwrite a serving table and its rejected rows. Readers see the old table or the new one, never a mix."""
    validated_df = conform(
        gold.read_as_of(lake, name, load_date), TABLE_DEFINITIONS[name]
    )
    published_stats, rejected_stats = run_in_parallel(
        lake.spark,
        partial(
            lake.served(name).replace,
            validated_df.filter("violations = ''").drop("violations", "unfit_values"),
        ),
        partial(lake.rejected(name).replace, validated_df.filter("violations <> ''")),
    )
    return {"published": published_stats["rows"], "rejected": rejected_stats["rows"]}


def publish_all(
    lake: Lakehouse, load_date: date | None = None
) -> dict[str, dict[str, int]]:
    """Publish all twelve Gold tables."""
    counts = run_in_parallel(
        lake.spark, *(partial(publish, lake, name, load_date) for name in gold.TABLES)
    )
    return dict(zip(gold.TABLES, counts))


def read_validated_rows(lake: Lakehouse, name: str) -> DataFrame:
    """Return the union of a table's published and rejected rows, distinguished by `published` and `violations`."""
    published_df = lake.served(name).read().withColumn("violations", lit(""))
    return union_all([published_df, lake.rejected(name).read()]).withColumn(
        "published", col("violations") == ""
    )


def with_orphan_keys(lake: Lakehouse, name: str) -> DataFrame:
    """Read a serving table and add `dangling_keys`, listing foreign keys with no match in the published dimensions.

    An inner join on an orphan key drops the row. The referenced dimension row was rejected or never existed.
    """
    df = lake.served(name).read()
    foreign_keys = [
        key for key in FOREIGN_KEYS if key in df.columns and name in gold.FACTS
    ]
    for key in foreign_keys:
        df = lookup_join(
            df,
            lake.served(FOREIGN_KEYS[key])
            .read()
            .select(key, lit(True).alias(f"_has_{key}")),
            key,
        )
    orphan_keys = concat_ws(
        ",", *(when(isnull(f"_has_{key}"), key) for key in foreign_keys)
    )
    return df.withColumn("dangling_keys", orphan_keys).drop(
        *(f"_has_{key}" for key in foreign_keys)
    )


def data_quality_summary(lake: Lakehouse) -> DataFrame:
    """Count each table's rejected rows by combination of violations, and published rows by combination of orphan keys."""

    def get_validation_results(name: str) -> DataFrame:
        published_df = with_orphan_keys(lake, name).selectExpr(
            "true AS published", "'' AS violations", "dangling_keys"
        )
        return published_df.union(
            lake.rejected(name).read().selectExpr("false", "violations", "''")
        )

    results_df = union_with_label(
        "table_name", {name: get_validation_results(name) for name in gold.TABLES}
    )
    return results_df.groupBy(*results_df.columns).agg(count("*").alias("row_count"))
