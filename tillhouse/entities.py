"""The three source entities, with their schemas and target warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Entity:
    """A type of source record.

    Attributes:
        name: the name used in file names, rules and contracts.
        feed: the table of raw, unvalidated records.
        table: the target warehouse table.
        surrogate_key: the key column of the target table.
        fields: the source fields and their storage types; the business key comes first.
        hashed_fields: the fields, in order, that are hashed when the source provides no ``row_hash``.
        added: the fields that contracts add to the standard schema. They do not affect entity equality.
    """

    name: str
    feed: str
    table: str
    surrogate_key: str
    fields: Mapping[str, str] = field(compare=False)
    hashed_fields: tuple[str, ...]
    added: Mapping[str, str] = field(default_factory=dict, compare=False)

    def with_fields(self, extra_fields: Mapping[str, str]) -> Entity:
        return replace(
            self,
            fields={**self.fields, **extra_fields},
            added={**self.added, **extra_fields},
        )

    @property
    def own_id(self) -> str:
        return next(iter(self.fields))

    @property
    def attributes(self) -> list[str]:
        """All field names except the business key."""
        return list(self.fields)[1:]


CUSTOMERS = Entity(
    name="customers",
    feed="customer_feed",
    table="dim_customers",
    surrogate_key="customer_key",
    fields={
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "zip_code": "string",
        "date_of_birth": "date",
        "registration_date": "timestamp_ntz",
        "row_hash": "string",
    },
    hashed_fields=(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "city",
        "state",
        "country",
    ),
)

PRODUCTS = Entity(
    name="products",
    feed="product_feed",
    table="dim_products",
    surrogate_key="product_key",
    fields={
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "sub_category": "string",
        "brand": "string",
        "unit_price": "decimal(12,2)",
        "cost_price": "decimal(12,2)",
        "supplier": "string",
        "stock_quantity": "int",
        "row_hash": "string",
    },
    hashed_fields=(
        "product_id",
        "product_name",
        "category",
        "brand",
        "unit_price",
        "cost_price",
    ),
)

SALES = Entity(
    name="sales",
    feed="sales_feed",
    table="fact_sales",
    surrogate_key="sale_key",
    fields={
        "sale_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
        "total_amount": "decimal(12,2)",
        "discount_percent": "decimal(5,2)",
        "sale_date": "timestamp_ntz",
        "payment_method": "string",
        "store_location": "string",
        "row_hash": "string",
    },
    hashed_fields=(
        "sale_id",
        "customer_id",
        "product_id",
        "quantity",
        "total_amount",
        "sale_date",
    ),
)

DIMENSIONS = (CUSTOMERS, PRODUCTS)
ENTITIES = (*DIMENSIONS, SALES)
ENTITY_BY_NAME = {entity.name: entity for entity in ENTITIES}
