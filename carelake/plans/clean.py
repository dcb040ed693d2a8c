"""Cleaning of category texts in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carelake.operators.categories import STANDARD, category_texts, cleaned


def clean_categories(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the base tables with standard category texts under `root/<table>`; return every text found."""
    for name, columns in STANDARD.items():
        cleaned(tables[name], columns).write.parquet(f"{root}/{name}")
    return category_texts(tables)
