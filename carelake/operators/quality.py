"""Data-quality checks and enforcement of the declared warehouse constraints.

Spark's file tables do not enforce CHECK, NOT NULL, length or foreign-key
constraints, so each declared rule runs as a job over the tables.  The
counting checks are global aggregates (one partial row per task); the
foreign-key check counts fact rows per patient before the anti join, so the
join sees one row per patient on each side whatever the skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake import schemas
from carelake.operators.joins import lookup_join

CHECK_COLUMNS = ["table_name", "column_name", "rule", "violations"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _rows(table: DataFrame, table_name: str, entries: list[tuple[str, str, object]]) -> DataFrame:
    """One global aggregate over `table`, unpivoted to (table, column, rule, violations)."""
    aggs = [F.count_if(cond).cast("bigint").alias(f"v{i}") for i, (_, _, cond) in enumerate(entries)]
    row = table.agg(*aggs)
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.col(f"v{i}").alias("violations"),
        )
        for i, (column, rule, _) in enumerate(entries)
    ]
    return row.select(F.inline(F.array(*structs)))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, null keys included."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in tables.items()
        ]
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, null_count) for each column holding at least one null."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
        structs = [
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
        frames.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    return _union(frames).where(F.col("null_count") > 0)


def _distinct_keys(df: DataFrame, key: str):
    """Distinct values of `key`, all nulls counting as one value."""
    return F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))


def duplicate_counts(raw: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """Rows beyond the first per business key of each raw extract."""
    keys = keys or {name: key for name, (_, key) in schemas.RAW_TABLES.items()}
    return _union(
        [
            df.agg((F.count(F.lit(1)) - F.coalesce(_distinct_keys(df, keys[name]), F.lit(0))).alias("duplicates"))
            .select(F.lit(name).alias("table_name"), F.col("duplicates").cast("bigint"))
            for name, df in raw.items()
        ]
    )


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stored table: null keys, and rows beyond the first per non-null key."""
    frames = []
    for name, df in tables.items():
        key = schemas.PRIMARY_KEYS[name]
        row = df.agg(
            F.count_if(F.col(key).isNull()).cast("bigint").alias("nulls"),
            (F.count(F.col(key)) - F.count_distinct(F.col(key))).cast("bigint").alias("dups"),
        )
        frames.append(
            row.select(
                F.inline(
                    F.array(
                        F.struct(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), F.lit("not_null").alias("rule"), F.col("nulls").alias("violations")),
                        F.struct(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"), F.lit("unique").alias("rule"), F.col("dups").alias("violations")),
                    )
                )
            )
        )
    return _union(frames)


def _patient_keys(patients: DataFrame) -> DataFrame:
    return patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact table: rows whose non-null patient_id matches no dimension row."""
    known = _patient_keys(tables["dim_patients"])
    frames = []
    for fact, column, ref in schemas.FOREIGN_KEYS:
        per_key = tables[fact].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        missing = per_key.join(known.withColumnRenamed("patient_id", column), column, "left_anti")
        frames.append(
            missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
                F.lit(fact).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(f"references {ref}").alias("rule"),
                "violations",
            )
        )
    return _union(frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of the declared NOT NULL columns."""
    frames = []
    for name in ("dim_patients", "fact_claims", "fact_encounters"):
        cols = [c for t, c in schemas.NOT_NULL_COLUMNS if t == name]
        frames.append(_rows(tables[name], name, [(c, "not_null", F.col(c).isNull()) for c in cols]))
    return _union(frames)


def _out_of_range(column: str, low, high):
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < low)
    if high is not None:
        cond = cond | (c > high)
    return F.coalesce(cond, F.lit(False))


def check_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows outside the declared value ranges; nulls pass."""
    return _union(
        [
            _rows(tables[t], t, [(c, rule, _out_of_range(c, low, high))])
            for t, c, rule, low, high in schemas.RANGE_RULES
        ]
    )


def _too_long(column: str, limit: int):
    return F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))


def check_type_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null text values longer than the declared VARCHAR length (in characters)."""
    frames = []
    for name in ("dim_patients", "fact_claims", "fact_encounters"):
        entries = [(c, n) for t, c, n in schemas.TEXT_LENGTHS if t == name]
        row = tables[name].agg(*[F.count_if(_too_long(c, n)).cast("bigint").alias(f"v{i}") for i, (c, n) in enumerate(entries)])
        structs = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(n).cast("int").alias("max_length"),
                F.col(f"v{i}").alias("violations"),
            )
            for i, (c, n) in enumerate(entries)
        ]
        frames.append(row.select(F.inline(F.array(*structs))))
    return _union(frames)


def _rule_entries(name: str) -> list[tuple[str, str, str, object]]:
    """(check, column, rule, violation condition) of every per-row rule of one table."""
    key = schemas.PRIMARY_KEYS[name]
    entries = [("check_primary_keys", key, "not_null", F.col(key).isNull())]
    entries += [("check_not_null", c, "not_null", F.col(c).isNull()) for t, c in schemas.NOT_NULL_COLUMNS if t == name]
    entries += [
        ("check_ranges", c, rule, _out_of_range(c, low, high))
        for t, c, rule, low, high in schemas.RANGE_RULES
        if t == name
    ]
    entries += [
        ("check_type_bounds", c, f"max_length {n}", _too_long(c, n)) for t, c, n in schemas.TEXT_LENGTHS if t == name
    ]
    return entries


def rule_counts(name: str) -> list[Column]:
    """Aggregates that count the rows of a table which break each rule on single rows."""
    return [F.count_if(cond).cast("bigint").alias(f"v{i}") for i, (_, _, _, cond) in enumerate(_rule_entries(name))]


def named_counts(name: str, counts: dict[str, int]) -> list[tuple[str, str, str, str, int]]:
    """(check, table, column, rule, violations) from the values of rule_counts()."""
    return [(check, name, column, rule, counts[f"v{i}"]) for i, (check, column, rule, _) in enumerate(_rule_entries(name))]


def _all_rules_of(name: str, df: DataFrame) -> DataFrame:
    """Every per-row rule and the key uniqueness of one table in a single aggregate."""
    key = schemas.PRIMARY_KEYS[name]
    dups = (F.count(F.col(key)) - F.count_distinct(F.col(key))).cast("bigint").alias("dups")
    rules = [(check, column, rule, f"v{i}") for i, (check, column, rule, _) in enumerate(_rule_entries(name))]
    structs = [
        F.struct(
            F.lit(check).alias("check"),
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.col(count).alias("violations"),
        )
        for check, column, rule, count in [*rules, ("check_primary_keys", key, "unique", "dups")]
    ]
    return df.agg(*rule_counts(name), dups).select(F.inline(F.array(*structs)))


def validate_warehouse(tables: dict[str, DataFrame]) -> DataFrame:
    """All constraint checks as one result: check, table, column, rule, violations, passed.

    Each base table is read by one aggregate that evaluates all of its
    per-row rules together; the foreign keys add one anti join per fact.
    """
    parts = [_all_rules_of(name, tables[name]) for name in ("dim_patients", "fact_claims", "fact_encounters")]
    parts.append(
        check_primary_keys({"kpi_monthly_summary": tables["kpi_monthly_summary"]}).select(
            F.lit("check_primary_keys").alias("check"), *CHECK_COLUMNS
        )
    )
    parts.append(check_foreign_keys(tables).select(F.lit("check_foreign_keys").alias("check"), *CHECK_COLUMNS))
    return _union(parts).select("*", (F.col("violations") == 0).alias("passed"))


def _with_known_patient(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Adds `_known`: true when patient_id matches a dimension row, else null."""
    known = _patient_keys(patients).withColumn("_known", F.lit(True))
    return lookup_join(facts, known, "patient_id", "left")


def orphan_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null patient_id matches no dimension row."""
    frames = []
    for fact, column, _ in schemas.FOREIGN_KEYS:
        key = schemas.PRIMARY_KEYS[fact]
        facts = tables[fact].select(key, column).where(F.col(column).isNotNull())
        tagged = _with_known_patient(facts, tables["dim_patients"])
        frames.append(
            tagged.where(F.col("_known").isNull()).select(
                F.lit(fact).alias("table_name"), F.col(key).alias("record_id"), F.col(column).alias("patient_id")
            )
        )
    return _union(frames)


def row_rules(table_name: str, df: DataFrame) -> list:
    """'<column>:<rule>' expressions (or null) for each rule a row of `table_name` can break."""
    rules = []
    key = schemas.PRIMARY_KEYS[table_name]
    not_null = [key] + [c for t, c in schemas.NOT_NULL_COLUMNS if t == table_name]
    for c in not_null:
        rules.append(F.when(F.col(c).isNull(), F.lit(f"{c}:not_null")))
    for t, c, _, low, high in schemas.RANGE_RULES:
        if t == table_name:
            rules.append(F.when(_out_of_range(c, low, high), F.lit(f"{c}:range")))
    for t, c, n in schemas.TEXT_LENGTHS:
        if t == table_name:
            rules.append(F.when(_too_long(c, n), F.lit(f"{c}:max_length")))
    if "_known" in df.columns:
        rules.append(F.when(F.col("patient_id").isNotNull() & F.col("_known").isNull(), F.lit("patient_id:foreign_key")))
    return rules


def tag_violations(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each base table with a `rules` column: the sorted distinct rules its row breaks."""
    tagged = {}
    for name in ("dim_patients", "fact_claims", "fact_encounters"):
        df = tables[name]
        if any(f == name for f, _, _ in schemas.FOREIGN_KEYS):
            df = _with_known_patient(df, tables["dim_patients"])
        rules = F.array_sort(F.array_distinct(F.array_compact(F.array(*row_rules(name, df)))))
        tagged[name] = df.withColumn("rules", rules).drop("_known")
    return tagged


def quarantine_invalid_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row breaking at least one rule: table, key, broken rules."""
    frames = []
    for name, df in tag_violations(tables).items():
        key = schemas.PRIMARY_KEYS[name]
        frames.append(
            df.where(F.size("rules") > 0).select(
                F.lit(name).alias("table_name"), F.col(key).alias("record_key"), "rules"
            )
        )
    return _union(frames)


def apply_defaults(df: DataFrame, table: str, as_of) -> DataFrame:
    """Adds declared defaults for absent columns and the audit time; explicit nulls stay.

    Columns come out in declared order, followed by the audit column.
    """
    out = df
    for column, (value, dtype) in schemas.COLUMN_DEFAULTS.get(table, {}).items():
        if column not in out.columns:
            out = out.withColumn(column, F.lit(value).cast(dtype))
    out = out.withColumn(schemas.AUDIT_COLUMNS[table], F.lit(as_of).cast("timestamp"))
    declared = [f.name for f in schemas.STORED_SCHEMAS[table].fields]
    ordered = [c for c in declared if c in out.columns]
    extra = [c for c in out.columns if c not in declared]
    return out.select(*ordered, *extra)
