"""Declarative star schema definitions, and generic pipelines to build, extend and load them."""
