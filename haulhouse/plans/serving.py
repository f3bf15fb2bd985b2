"""Schemas and constraints for the twelve serving tables that analysts query."""

from haulhouse.operators.constraints import Field, TableDefinition


def _text_field(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


def _code_field(name: str) -> Field:
    return _text_field(name, 50, required=True)


def _required_fields(
    data_type: str, *names: str, default: bool | int | None = None
) -> list[Field]:
    return [Field(name, data_type, required=True, default=default) for name in names]


def _define_table(*fields: Field, primary_key: tuple[str, ...] = ()) -> TableDefinition:
    return TableDefinition(fields, primary_key)


_SCD2_FIELDS = (
    *_required_fields("date", "start_date"),
    Field("end_date", "date"),
    *_required_fields("boolean", "is_current", default=True),
)

TABLE_DEFINITIONS = {
    "dim_customer": _define_table(
        *_required_fields("bigint", "customer_sk"),
        _code_field("customer_id"),
        _text_field("customer_name", 200),
        _text_field("email", 200),
        _text_field("city", 100),
        _text_field("loyalty_tier", 50),
        *_SCD2_FIELDS,
    ),
    "dim_product": _define_table(
        *_required_fields("bigint", "product_sk"),
        _code_field("product_id"),
        _text_field("product_name", 300),
        _text_field("category", 100),
        _text_field("sub_category", 100),
        Field("unit_price", "decimal(10,2)"),
        *_SCD2_FIELDS,
    ),
    "dim_carrier": _define_table(
        _code_field("carrier_id"),
        _text_field("carrier_name", 200),
        _text_field("carrier_type", 100),
        _text_field("region", 100),
        _text_field("contact_email", 200),
        Field("last_updated", "date"),
        primary_key=("carrier_id",),
    ),
    "dim_warehouse": _define_table(
        *_required_fields("bigint", "warehouse_sk"),
        _code_field("warehouse_id"),
        _text_field("warehouse_name", 200),
        _text_field("city", 100),
        _text_field("region", 100),
        _text_field("country", 100),
        *_required_fields("boolean", "is_active", default=True),
    ),
    "dim_date": _define_table(
        *_required_fields("int", "date_key"),
        *_required_fields("date", "full_date"),
        *_required_fields("int", "year", "quarter", "month"),
        _text_field("month_name", 20, required=True),
        *_required_fields("int", "week"),
        _text_field("day_of_week", 15, required=True),
        *_required_fields("boolean", "is_weekend"),
        primary_key=("date_key",),
    ),
    "fact_orders": _define_table(
        _code_field("order_id"),
        *_required_fields("bigint", "customer_sk", "product_sk", "warehouse_sk"),
        *_required_fields("int", "date_key", "quantity"),
        *_required_fields("decimal(10,2)", "unit_price"),
        *_required_fields("decimal(14,2)", "order_value"),
        _code_field("order_status_std"),
        *_required_fields("boolean", "sla_breach_flag", default=False),
        *_required_fields("date", "load_date"),
    ),
    "fact_shipments": _define_table(
        _code_field("shipment_id"),
        _code_field("order_id"),
        _code_field("carrier_id"),
        _text_field("carrier_name", 200),
        _text_field("carrier_type", 100),
        _text_field("region", 100),
        *_required_fields("bigint", "customer_sk", "product_sk"),
        *_required_fields("int", "date_key"),
        _code_field("event_type_std"),
        Field("event_timestamp", "timestamp_ntz"),
        Field("pickup_ts", "timestamp_ntz"),
        Field("delivery_ts", "timestamp_ntz"),
        Field("transit_days", "decimal(8,2)"),
        *_required_fields("boolean", "sla_breached", default=False),
        *_required_fields("date", "load_date"),
    ),
    "fact_inventory": _define_table(
        *_required_fields("bigint", "product_sk", "warehouse_sk"),
        *_required_fields("int", "date_key", "stock_on_hand", "reorder_threshold"),
        *_required_fields("int", "units_received", "units_dispatched", default=0),
        *_required_fields("int", "net_movement", "stock_vs_threshold"),
        *_required_fields("boolean", "below_reorder", default=False),
        *_required_fields("date", "load_date"),
    ),
    "kpi_sla_compliance": _define_table(
        *_required_fields("int", "year", "month"),
        _code_field("carrier_id"),
        _text_field("carrier_name", 200),
        _text_field("region", 100),
        *_required_fields("bigint", "total_deliveries", "on_time_deliveries"),
        Field("avg_transit_days", "decimal(8,2)"),
        *_required_fields("decimal(5,2)", "sla_compliance_rate"),
    ),
    "kpi_carrier_scorecard": _define_table(
        _code_field("carrier_id"),
        _text_field("carrier_name", 200),
        *_required_fields("decimal(5,2)", "avg_on_time_rate"),
        Field("avg_transit_days", "decimal(8,2)"),
        *_required_fields("bigint", "total_deliveries"),
        *_required_fields("int", "performance_rank"),
    ),
    "kpi_warehouse_stock": _define_table(
        _text_field("warehouse_name", 200, required=True),
        _text_field("region", 100, required=True),
        _text_field("category", 100, required=True),
        *_required_fields(
            "bigint", "total_stock", "total_threshold", "sku_below_reorder"
        ),
    ),
    "kpi_fulfilment_rate": _define_table(
        *_required_fields("int", "year", "month"),
        _text_field("region", 100, required=True),
        *_required_fields("bigint", "total_orders", "fulfilled_orders"),
        *_required_fields("decimal(31,2)", "total_order_value"),
        *_required_fields("decimal(5,2)", "fulfilment_rate"),
        *_required_fields("decimal(31,2)", "revenue_at_risk"),
    ),
}

# Maps each fact table foreign key to the dimension it references.
FOREIGN_KEYS = {
    "customer_sk": "dim_customer",
    "product_sk": "dim_product",
    "warehouse_sk": "dim_warehouse",
    "carrier_id": "dim_carrier",
    "date_key": "dim_date",
}
