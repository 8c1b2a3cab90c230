"""Queries that validate key and check constraints, since Parquet tables don't enforce them."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.numbering import find_invalid_bitmap_words
from tillhouse.runtime import union_all
from tillhouse.tables import CheckConstraint, Table


class IntegrityError(ValueError):
    """Rows failed validation and were not written. ``violations`` has row counts per violation."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(sorted(violations.items()))
        summary = ", ".join(
            f"{name} ({row_count} rows)" for name, row_count in self.violations.items()
        )
        super().__init__(f"Refused: {summary}")


def raise_on_violations(*violation_counts: Mapping[str, int]) -> None:
    """Raise ``IntegrityError`` if any count in ``violation_counts`` is non-zero."""
    violations = {
        name: count
        for counts in violation_counts
        for name, count in counts.items()
        if count
    }
    if violations:
        raise IntegrityError(violations)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks these columns: {', '.join(missing)}")


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``problem`` and ``row_count``."""
    has_null = F.expr(" OR ".join(f"`{column}` IS NULL" for column in keys))
    violation = F.when(has_null, "null_key").when(F.col("row_count") > 1, "repeated")
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return key_counts_df.withColumn("problem", violation).where(F.isnotnull("problem"))


def find_foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return orphaned child keys with their ``row_count``. Keys containing a null are ignored."""
    child_keys_df = (
        child_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
    )
    return child_keys_df.join(parent_df.select(*keys), list(keys), "left_anti")


def explode_violations(
    df: DataFrame, checks: Sequence[tuple[Column, Mapping[str, Column]]]
) -> DataFrame:
    """Return one row per input row and true condition, adding that condition's detail columns."""
    detail_structs = [
        F.when(
            condition, F.struct(*(value.alias(name) for name, value in details.items()))
        )
        for condition, details in checks
    ]
    has_violation = F.greatest(F.lit(False), *(condition for condition, _ in checks))
    return df.where(has_violation).select(
        "*", F.inline(F.array_compact(F.array(*detail_structs)))
    )


def find_rule_violations(df: DataFrame, rules: Sequence[CheckConstraint]) -> DataFrame:
    """Return one row per input row and violated rule, adding ``rule`` and ``bad_value`` strings."""
    return explode_violations(
        df,
        [
            (
                F.expr(f"NOT ({rule.condition})"),
                {
                    "rule": F.lit(rule.name),
                    "bad_value": F.col(rule.column).cast("string"),
                },
            )
            for rule in rules
        ],
    )


def count_violations(
    table_dfs: Mapping[Table, DataFrame],
    existing_dfs: Mapping[Table, DataFrame] | None = None,
    waived: Collection[str] = (),
) -> dict[str, int]:
    """Validate each table against its declared constraints and return row counts per violation.

    A foreign key may reference rows in ``table_dfs`` or ``existing_dfs``. Rules and foreign keys
    named in ``waived`` are skipped. All checks run as one query, with one shuffle per key.
    """
    existing_dfs = existing_dfs or {}
    references: dict[Table, dict[str, DataFrame]] = {table: {} for table in table_dfs}
    rule_violations = {}
    for table, df in table_dfs.items():
        for foreign_key in table.foreign_keys:
            if foreign_key.name not in waived:
                references.setdefault(foreign_key.parent, {})[
                    f"{table.name}.{foreign_key.name}"
                ] = df
        if rules := [rule for rule in table.rules if rule.name not in waived]:
            violation = F.concat(F.lit(f"{table.name}."), "rule")
            rule_violations[table] = find_rule_violations(df, rules).select(
                violation, F.lit(1)
            )

    # No foreign key references the largest tables. One bitmap validates their key and rules far
    # more cheaply than counting, so their violations are counted only if the bitmap check fails.
    violation_dfs, bitmap_tables = [], []
    for table, child_dfs in references.items():
        if not child_dfs and [table.columns[name] for name in table.key] == ["bigint"]:
            bitmap_tables.append(table)
            invalid_words_df = find_invalid_bitmap_words(
                _select_key_if_valid(table, table_dfs[table], waived), *table.key
            )
            violation_dfs.append(invalid_words_df.select(F.lit(table.name), F.lit(1)))
        else:
            violation_dfs.append(
                _check_key_constraints(
                    table, table_dfs.get(table), existing_dfs.get(table), child_dfs
                )
            )
    violation_dfs += (
        df for table, df in rule_violations.items() if table not in bitmap_tables
    )
    violation_counts = _collect_violation_counts(violation_dfs)

    failed_tables = [
        table for table in bitmap_tables if violation_counts.pop(table.name, 0)
    ]
    detail_dfs = [
        _check_key_constraints(table, table_dfs[table], None, {})
        for table in failed_tables
    ]
    detail_dfs += (
        df for table, df in rule_violations.items() if table in failed_tables
    )
    return violation_counts | _collect_violation_counts(detail_dfs)


def _select_key_if_valid(
    table: Table, df: DataFrame, waived: Collection[str]
) -> DataFrame:
    """Select the table's single key column, set to null for rows that violate a rule."""
    (key,) = table.key
    predicates = (
        f"({rule.condition}) IS NOT FALSE"
        for rule in table.rules
        if rule.name not in waived
    )
    return df.select(
        F.when(F.expr(" AND ".join(predicates) or "true"), F.col(key)).alias(key)
    )


def _check_key_constraints(
    table: Table,
    incoming_df: DataFrame | None,
    existing_df: DataFrame | None,
    child_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Count rows with null or duplicate keys in ``incoming_df`` and orphans in ``child_dfs``."""
    keys = list(table.key)
    dfs_by_role = {"_own": incoming_df, "_stored": existing_df}
    dfs_by_role |= {
        f"_child{i}": df.dropna(subset=keys) for i, df in enumerate(child_dfs.values())
    }
    tagged_keys_df = union_all(
        df.select(*keys, F.lit(role).alias("_role"))
        for role, df in dfs_by_role.items()
        if df is not None
    )
    key_counts_df = tagged_keys_df.groupBy(*keys).agg(
        *(F.count_if(F.col("_role") == role).alias(role) for role in dfs_by_role)
    )
    has_null = " OR ".join(f"`{name}` IS NULL" for name in keys)
    violation_exprs = {
        f"{table.name}.null_key": f"if({has_null}, _own, 0)",
        f"{table.name}.repeated": f"if(NOT ({has_null}) AND _own > 1, _own, 0)",
        **{
            name: f"if(_own + _stored = 0, _child{i}, 0)"
            for i, name in enumerate(child_dfs)
        },
    }
    stack_args = ", ".join(
        f"'{name}', {count_sql}" for name, count_sql in violation_exprs.items()
    )
    return key_counts_df.selectExpr(f"stack({len(violation_exprs)}, {stack_args})")


def _collect_violation_counts(violation_dfs: Sequence[DataFrame]) -> dict[str, int]:
    if not violation_dfs:
        return {}
    combined_df = union_all(
        df.toDF("problem", "row_count") for df in violation_dfs
    ).where("row_count > 0")
    return dict(combined_df.groupBy("problem").sum("row_count").collect())
