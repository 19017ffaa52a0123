"""Table contracts: source schemas, warehouse schemas, keys, rules and lookups.

Every reader, builder, check and DDL statement in the package is driven from
these declarations, so a column or rule is stated exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# --------------------------------------------------------------------------
# Raw sources, as exported: ids and dates are text, money is double.
# --------------------------------------------------------------------------

ORDER_DATE_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        *[(c, S) for c in ORDER_DATE_COLUMNS],
    ),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "products": _schema(
        ("product_id", S), ("product_category_name", S),
        ("product_name_lenght", I), ("product_description_lenght", I),
        ("product_photos_qty", I), ("product_weight_g", D), ("product_length_cm", D),
        ("product_height_cm", D), ("product_width_cm", D),
    ),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S),
        ("seller_state", S),
    ),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
}

# The eight sources the star schema is built from; geolocation is only profiled.
MODEL_SOURCES = (
    "shop_orders", "order_items", "order_payments", "order_reviews",
    "products", "customers", "sellers", "category_translation",
)
ALL_SOURCES = tuple(SOURCE_SCHEMAS)

# Declared key of each raw source.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "geolocation": ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    "category_translation": ("product_category_name",),
}

# Declared relationships between sources: (left, right, key).
SOURCE_RELATIONSHIPS: tuple[tuple[str, str, str], ...] = (
    ("shop_orders", "order_items", "order_id"),
    ("shop_orders", "order_payments", "order_id"),
    ("shop_orders", "order_reviews", "order_id"),
    ("shop_orders", "customers", "customer_id"),
    ("order_items", "products", "product_id"),
    ("order_items", "sellers", "seller_id"),
    ("products", "category_translation", "product_category_name"),
)

# --------------------------------------------------------------------------
# Brazilian states by macro-region; anything else has no region.
# --------------------------------------------------------------------------

REGION_STATES: dict[str, tuple[str, ...]] = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
REGION_BY_STATE: dict[str, str] = {s: r for r, states in REGION_STATES.items() for s in states}
# Report order of the regions, largest market first.
REGION_REPORT_ORDER = ("Sudeste", "Nordeste", "Sul", "Centro-Oeste", "Norte")
UNKNOWN = "unknown"

# --------------------------------------------------------------------------
# Warehouse (star schema) contracts.
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class Column:
    name: str
    type: str  # Spark SQL type of the stored column
    required: bool = False  # NOT NULL
    max_chars: int | None = None  # text length limit in characters
    rule: str | None = None  # SQL predicate that must not be false


@dataclass(frozen=True)
class WarehouseTable:
    name: str
    columns: tuple[Column, ...]
    unique_keys: tuple[tuple[str, ...], ...]  # primary key first
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())  # (column, table, column)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl)

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


_REGIONS_SQL = "IN ('Norte', 'Nordeste', 'Centro-Oeste', 'Sudeste', 'Sul', 'unknown')"
ID = 32  # characters in every id

DIM_CUSTOMER = WarehouseTable(
    "dim_customer",
    (
        Column("customer_key", "int", True),
        Column("customer_id", "string", True, ID),
        Column("customer_unique_id", "string", True, ID),
        Column("customer_zip_code_prefix", "int", True),
        Column("customer_city", "string", True, 120),
        Column("customer_state", "string", True, 2),
        Column("customer_region", "string", True, 20, f"customer_region {_REGIONS_SQL}"),
    ),
    (("customer_key",), ("customer_id",)),
)

DIM_PRODUCT = WarehouseTable(
    "dim_product",
    (
        Column("product_key", "int", True),
        Column("product_id", "string", True, ID),
        Column("product_category_name", "string", True, 100),
        Column("product_category_name_english", "string", True, 100),
        Column("product_name_lenght", "int", rule="product_name_lenght >= 0"),
        Column("product_description_lenght", "int", rule="product_description_lenght >= 0"),
        Column("product_photos_qty", "int", rule="product_photos_qty >= 0"),
        Column("product_weight_g", "decimal(12,2)", rule="product_weight_g >= 0"),
        Column("product_length_cm", "decimal(10,2)", rule="product_length_cm >= 0"),
        Column("product_height_cm", "decimal(10,2)", rule="product_height_cm >= 0"),
        Column("product_width_cm", "decimal(10,2)", rule="product_width_cm >= 0"),
    ),
    (("product_key",), ("product_id",)),
)

DIM_SELLER = WarehouseTable(
    "dim_seller",
    (
        Column("seller_key", "int", True),
        Column("seller_id", "string", True, ID),
        Column("seller_zip_code_prefix", "int", True),
        Column("seller_city", "string", True, 120),
        Column("seller_state", "string", True, 2),
        Column("seller_region", "string", True, 20, f"seller_region {_REGIONS_SQL}"),
    ),
    (("seller_key",), ("seller_id",)),
)

DIM_DATE = WarehouseTable(
    "dim_date",
    (
        Column("date_key", "int", True),
        Column("date", "date", True),
        Column("year", "smallint", True),
        Column("quarter", "smallint", True, rule="quarter BETWEEN 1 AND 4"),
        Column("month", "smallint", True, rule="month BETWEEN 1 AND 12"),
        Column("month_name", "string", True, 20),
        Column("week", "smallint", True, rule="week BETWEEN 1 AND 53"),
        Column("day", "smallint", True, rule="day BETWEEN 1 AND 31"),
        Column("day_of_week", "smallint", True, rule="day_of_week BETWEEN 0 AND 6"),
        Column("day_name", "string", True, 20),
    ),
    (("date_key",), ("date",)),
)

FACT_SALES = WarehouseTable(
    "fact_sales",
    (
        Column("order_id", "string", True, ID),
        Column("order_item_id", "smallint", True, rule="order_item_id > 0"),
        Column("product_id", "string", True, ID),
        Column("seller_id", "string", True, ID),
        Column("customer_id", "string", True, ID),
        Column("order_status", "string", True, 20),
        Column("shipping_limit_date", "timestamp_ntz"),
        Column("order_purchase_timestamp", "timestamp_ntz", True),
        Column("order_approved_at", "timestamp_ntz"),
        Column("order_delivered_carrier_date", "timestamp_ntz"),
        Column("order_delivered_customer_date", "timestamp_ntz"),
        Column("order_estimated_delivery_date", "timestamp_ntz", True),
        Column("purchase_date_key", "int", True),
        Column("estimated_delivery_date_key", "int", True),
        Column("price", "decimal(14,2)", True, rule="price >= 0"),
        Column("freight_value", "decimal(14,2)", True, rule="freight_value >= 0"),
        Column("sales_value", "decimal(14,2)", True, rule="sales_value >= 0"),
        Column("freight_total", "decimal(14,2)", True, rule="freight_total >= 0"),
        Column("item_count", "smallint", True, rule="item_count > 0"),
        Column("delivery_days", "decimal(12,4)"),
        Column("estimated_days", "decimal(12,4)"),
        Column("is_late", "boolean"),
        Column("payment_value_total", "decimal(14,2)"),
        Column("payment_count", "smallint"),
        Column("payment_installments_max", "smallint"),
        Column("payment_types", "string", max_chars=120),
        Column("review_score_average", "decimal(4,2)",
               rule="review_score_average BETWEEN 1 AND 5"),
        Column("review_count", "int"),
    ),
    (("order_id", "order_item_id"),),
    (
        ("purchase_date_key", "dim_date", "date_key"),
        ("estimated_delivery_date_key", "dim_date", "date_key"),
        ("customer_id", "dim_customer", "customer_id"),
        ("product_id", "dim_product", "product_id"),
        ("seller_id", "dim_seller", "seller_id"),
    ),
)

# Load order: dimensions before the fact that references them.
STAR_TABLES: dict[str, WarehouseTable] = {
    t.name: t for t in (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_DATE, FACT_SALES)
}
VIEW_NAMES = ("v_order_metrics", "v_sales_by_date_category")

# Magnitude limits of stored numbers, after rounding half away from zero.
INTEGER_LIMITS = {"smallint": 32767, "int": 2147483647}


def decimal_limit(type_name: str) -> tuple[int, int] | None:
    """(precision, scale) of a decimal type name, else None."""
    if not type_name.startswith("decimal("):
        return None
    p, s = type_name[len("decimal("):-1].split(",")
    return int(p), int(s)


def widest_type(type_name: str) -> str:
    """The widest type that rounds numbers as ``type_name`` does; other types stay."""
    if type_name in INTEGER_LIMITS:
        return "bigint"
    limit = decimal_limit(type_name)
    return f"decimal(38,{limit[1]})" if limit else type_name
