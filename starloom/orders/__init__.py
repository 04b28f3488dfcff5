"""A second star schema, built from the orders table."""

from starloom.orders.star import orders_to_star

__all__ = ["orders_to_star"]
