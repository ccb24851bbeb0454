"""Declared schemas of the inventory tables.

Quantities and money are ``decimal(18,4)``; timestamps are UTC instants.
The relational column rules (required columns, text lengths, checks, keys and
references) live in :mod:`ledgerlake.operators.integrity`.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "warehouses": "warehouse_id bigint, code string, name string, address string, is_active boolean, "
                  "created_at timestamp, updated_at timestamp",
    "categories": "category_id bigint, name string, parent_category_id bigint, description string, "
                  "season_peak_month int, created_at timestamp",
    "suppliers": "supplier_id bigint, code string, name string, contact_name string, contact_phone string, "
                 "contact_email string, address string, is_active boolean, created_at timestamp",
    "products": "product_id bigint, sku string, name string, category_id bigint, supplier_id bigint, "
                "purchase_price decimal(14,4), retail_price decimal(14,4), unit string, weight_kg decimal(10,3), "
                "is_active boolean, created_at timestamp, updated_at timestamp",
    "stock_levels": "stock_id bigint, product_id bigint, warehouse_id bigint, quantity decimal(18,4), "
                    "reserved_quantity decimal(18,4), reorder_point decimal(18,4), safety_stock decimal(18,4), "
                    "last_movement_at timestamp, created_at timestamp, updated_at timestamp",
    "site_inventory": "inventory_id bigint, product_id bigint, site_id bigint, quantity double, unit_cost double, "
                      "last_updated timestamp",
    "stock_movements": "movement_id bigint, movement_reference string, product_id bigint, movement_type string, "
                       "from_warehouse_id bigint, to_warehouse_id bigint, quantity decimal(18,4), "
                       "unit_cost decimal(18,4), reason string, related_table string, related_id bigint, "
                       "created_by string, created_at timestamp, modified_date timestamp",
    "receipt_batches": "batch_id bigint, product_id bigint, warehouse_id bigint, movement_id bigint, "
                       "received_qty decimal(18,4), remaining_qty decimal(18,4), unit_cost decimal(18,4), "
                       "received_at timestamp, consumed_at timestamp",
    "purchase_orders": "purchase_order_id bigint, po_number string, supplier_id bigint, warehouse_id bigint, "
                       "status string, order_date date, expected_date date, total_amount decimal(18,4), "
                       "created_by string, created_at timestamp, updated_at timestamp",
    "purchase_order_lines": "pod_id bigint, purchase_order_id bigint, product_id bigint, quantity decimal(18,4), "
                            "unit_price decimal(18,4), received_quantity decimal(18,4), created_at timestamp",
    "sales_orders": "sales_order_id bigint, so_number string, customer_name string, warehouse_id bigint, "
                    "status string, order_date date, total_amount decimal(18,4), created_by string, "
                    "created_at timestamp, updated_at timestamp",
    "sales_order_lines": "sod_id bigint, sales_order_id bigint, product_id bigint, quantity decimal(18,4), "
                         "unit_price decimal(18,4), shipped_quantity decimal(18,4), created_at timestamp",
}

TABLES = tuple(TABLE_DDL)

# Tables that are read by single jobs and belong to no integrity rule.
EXTRA_TABLE_DDL = {
    "purchase_receipts": "receipt_id bigint, purchase_order_id bigint, received_at timestamp, delivery_note string, "
                         "received_by string",
}

# Balances produced by the ledger operators.
BALANCE_DDL = "product_id bigint, warehouse_id bigint, quantity decimal(18,4), last_movement_at timestamp"


def schema_of(table: str) -> StructType:
    """The declared schema of one inventory table."""
    return StructType.fromDDL((TABLE_DDL | EXTRA_TABLE_DDL)[table])
