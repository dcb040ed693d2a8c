"""Standard spellings of category texts."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard texts by table and column.
STANDARD = {
    "dim_patients": {
        "gender": ["Male", "Female", "Other"],
        "primary_condition": ["Diabetes", "Hypertension", "CHF", "COPD", "None"],
        "payer_type": ["Medicare", "Medicaid", "Commercial", "Self-Pay"],
    },
    "fact_claims": {"claim_type": ["Inpatient", "Outpatient", "ER", "Pharmacy", "Lab"]},
    "fact_encounters": {
        "discharge_disposition": ["Home", "SNF", "Rehab", "AMA", "Expired"],
        "department": ["Cardiology", "General Medicine", "Orthopedics", "Oncology", "Emergency"],
    },
}
OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def standard_text(text: Column, standard: list[str]) -> Column:
    """The standard text that equals `text` but for the case of A-Z and white space at its ends; else null."""
    plain = F.translate(F.regexp_replace(text, OUTER_SPACE, ""), ascii_uppercase, ascii_lowercase)
    known = F.create_map(*[F.lit(x) for s in standard for x in (s.lower(), s)])
    return F.try_element_at(known, plain)


def cleaned(table: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """`table` with standard texts in place of their variants; other texts stay."""
    return table.withColumns({c: F.coalesce(standard_text(F.col(c), texts), c) for c, texts in columns.items()})


def category_texts(tables: dict[str, DataFrame]) -> DataFrame:
    """Every text found in a category column, its standard text or null, and its number of rows."""
    def found(name: str, columns: dict[str, list[str]]) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        counts = tables[name].select(F.explode(values).alias("v")).select("v.*").where("raw_value is not null")
        counts = counts.groupBy("column_name", "raw_value").agg(F.count("*").alias("row_count"))
        clean = F.coalesce(*[F.when(F.col("column_name") == c, standard_text(F.col("raw_value"), texts)) for c, texts in columns.items()])
        return counts.select(F.lit(name).alias("table_name"), "column_name", "raw_value", clean.alias("clean_value"), "row_count")

    return reduce(DataFrame.unionByName, [found(name, columns) for name, columns in STANDARD.items()])
