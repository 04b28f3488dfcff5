"""Starloom turns flat tables and spreadsheets into star-schema warehouses with PySpark."""
