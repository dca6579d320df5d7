"""Readers and writers for the coupon logs and the tables built from them."""

from couponcraft.sources.logs import Tables, load_tables, read_table

__all__ = ["Tables", "load_tables", "read_table"]
