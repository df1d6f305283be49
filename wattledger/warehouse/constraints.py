"""Unique and foreign key validation, run before a write is committed."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when, xxhash64

type Key = tuple[str, ...]

# Row origin tags. _OTHER marks the kept rows (unique keys) or the referenced table (foreign keys).
_WRITTEN, _REPLACED, _OTHER = range(3)


class KeyViolationError(Exception):
    """An entire write was rejected. `repeated` and `missing` count the violating rows per key."""

    def __init__(
        self, table: str, repeated: Mapping[Key, int], missing: Mapping[str, int]
    ):
        errors = [
            f"{count} rows repeat ({', '.join(key)})" for key, count in repeated.items()
        ]
        errors += [
            f"{count} rows have an unknown {column}"
            for column, count in missing.items()
        ]
        super().__init__(f"Write to {table} refused: {'; '.join(errors)}")
        self.repeated, self.missing = repeated, missing


def validate_key_constraints(
    table: str,
    unique: Sequence[Key],
    targets: Mapping[str, DataFrame],
    *,
    written: DataFrame,
    replaced: DataFrame,
    kept: DataFrame,
) -> None:
    """Raise `KeyViolationError` if `written` adds violations not already present in `replaced`.

    A `unique` key must have no duplicates across the written and `kept` rows. Each column in
    `targets` must be null or match the same-named column of its referenced table. Rows are
    pre-aggregated per key value before the shuffle, so hot keys don't cause skew.

    The first pass compares only hashes of the unique keys, which has no false negatives. Only the
    constraints it flags are counted exactly, and the replaced rows are read only for those.
    """
    rules = [*unique, *((column,) for column in targets)]

    def count_rows(*origins: int) -> Column:
        return count_if(col("_origin").isin(*origins))

    def find_violations(rule_id: int, exact: bool) -> DataFrame:
        key = rules[rule_id]
        is_unique = rule_id < len(unique)
        sources = {_WRITTEN: written, _OTHER: kept if is_unique else targets[key[0]]}
        if exact:
            sources[_REPLACED] = replaced
        tagged = (
            df.selectExpr(*key, f"{origin} AS _origin")
            for origin, df in sources.items()
        )
        duplicates = count_rows(_WRITTEN, _OTHER) - greatest(
            count_rows(_REPLACED, _OTHER), lit(1)
        )
        orphans = when(
            count_rows(_OTHER) == 0, count_rows(_WRITTEN) - count_rows(_REPLACED)
        )
        group_cols = key
        violation_count = duplicates if is_unique else orphans
        if is_unique and not exact:
            group_cols = [xxhash64(*key)]
            violation_count = F.count("*") - 1
        return (
            reduce(DataFrame.union, tagged)
            .filter(" OR ".join(f"{column} IS NOT NULL" for column in key))
            .groupBy(*group_cols)
            .agg(violation_count.alias("faults"))
            .filter("faults > 0")
            .select(lit(rule_id).alias("rule"), "faults")
        )

    def count_violations(rule_ids: Collection[int], exact: bool) -> dict[int, int]:
        if not rule_ids:
            return {}
        violations = reduce(
            DataFrame.union, (find_violations(i, exact) for i in rule_ids)
        )
        return dict(violations.groupBy("rule").sum("faults").collect())

    flagged_rules = count_violations(range(len(rules)), exact=False)
    if violation_counts := count_violations(flagged_rules, exact=True):
        repeated = {
            rules[i]: count for i, count in violation_counts.items() if i < len(unique)
        }
        missing = {
            rules[i][0]: count
            for i, count in violation_counts.items()
            if i >= len(unique)
        }
        raise KeyViolationError(table, repeated, missing)
