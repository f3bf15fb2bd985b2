"""Dimension queries in DuckDB SQL. Surrogate keys are omitted because their values are arbitrary."""

from haulhouse.queries.datasets_sql import LAST_LOAD_DATE

QUARTERLY_MERGES = "VALUES (DATE '2024-04-01', DATE '2024-04-01'), (DATE '2024-07-01', DATE '9999-12-31')"
DAILY_MERGES = "SELECT DISTINCT ingestion_timestamp::DATE, ingestion_timestamp::DATE FROM master_data"


def versions(entity: str, merges_sql: str) -> str:
    """Build SQL for an SCD Type 2 dimension.

    `merges_sql` yields one row per merge: its load date and its inclusive ingestion cutoff date.
    """
    attributes, tracked_columns = {
        "customer": (
            ["customer_name", "city", "loyalty_tier", "email"],
            ["city", "loyalty_tier"],
        ),
        "product": (
            ["product_name", "category", "sub_category", "unit_price"],
            ["category", "unit_price"],
        ),
    }[entity]
    window = f"(PARTITION BY {entity}_id ORDER BY start_date)"
    return f"""
    WITH offered AS (
        SELECT {entity}_id, {", ".join(attributes)}, start_date
        FROM master_data JOIN ({merges_sql}) AS merges(start_date, sees) ON ingestion_timestamp::DATE <= sees
        WHERE entity_type = '{entity}' AND {entity}_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {entity}_id, start_date
            ORDER BY ingestion_timestamp DESC, {", ".join(f"{name} DESC" for name in attributes)}) = 1
    ), opened AS (
        SELECT * FROM offered QUALIFY row_number() OVER {window} = 1
            OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER {window}" for name in tracked_columns)}
    )
    SELECT *, lead(start_date) OVER {window} AS end_date, end_date IS NULL AS is_current FROM opened"""


CUSTOMER_VERSIONS = versions("customer", QUARTERLY_MERGES)
PRODUCT_VERSIONS = versions("product", QUARTERLY_MERGES)
CUSTOMER_HISTORY = versions("customer", DAILY_MERGES)
PRODUCT_HISTORY = versions("product", DAILY_MERGES)
CURRENT_CUSTOMERS = f"SELECT customer_id, customer_name, city FROM ({CUSTOMER_VERSIONS}) WHERE is_current"
CURRENT_PRODUCTS = f"SELECT product_id, product_name, category FROM ({PRODUCT_VERSIONS}) WHERE is_current"

CARRIERS = f"""
SELECT DISTINCT carrier_id, carrier_name, carrier_type, region, contact_email, {LAST_LOAD_DATE} AS last_updated
FROM carrier_master QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY carrier_id)"""

WAREHOUSES = (
    "SELECT * REPLACE (coalesce(is_active, true) AS is_active) FROM warehouse_master"
)

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE owners AS (
    SELECT DISTINCT customer_id, if(email LIKE '%@%', lower(trim(email, ' ')), NULL) AS address
    FROM master_data WHERE entity_type = 'customer' AND customer_id IS NOT NULL
), links AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS other FROM owners WHERE address IS NOT NULL
), reached(customer_id, start) AS (
    SELECT customer_id, customer_id FROM owners ANTI JOIN (FROM links WHERE other < customer_id) USING (customer_id)
    UNION
    SELECT other, start FROM reached JOIN (FROM links UNION SELECT other, customer_id FROM links) USING (customer_id)
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(start) AS group_id FROM reached GROUP BY customer_id)"""
