"""Queries that check the warehouse's key constraints, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from stopclock.operators.dimensions import in_calendar
from stopclock.runtime.session import create_labels_df
from stopclock.schemas import ARRIVAL_KEY, FEED_FILES
from stopclock.settings import DEFAULTS, Settings

FACT_TABLE = "fact_vehicle_event"

# Rule: (fact column, dimension table, dimension column).
FACT_FOREIGN_KEYS = {
    "fact_route_unknown": ("route_id", "dim_route", "route_id"),
    "fact_stop_unknown": ("stop_id", "dim_stop", "stop_id"),
    "fact_vehicle_unknown": ("vehicle_id", "dim_vehicle", "vehicle_id"),
    "fact_weather_unknown": ("weather_id", "dim_weather", "id"),
}

# Rule: (table, columns).
UNIQUE_KEYS = {
    "fact_key_repeated": (FACT_TABLE, ARRIVAL_KEY),
    "feed_version_repeated": ("gtfs_feeds", ["feed_version"]),
    "route_repeated": ("stg_gtfs_routes", ["feed_id", "route_id"]),
    "stop_repeated": ("stg_gtfs_stops", ["feed_id", "stop_id"]),
}

# Rule: (table, column).
REQUIRED_IDS = {
    "route_id_null": ("stg_gtfs_routes", "route_id"),
    "stop_id_null": ("stg_gtfs_stops", "stop_id"),
}

RULES = [
    *FACT_FOREIGN_KEYS,
    "fact_time_unknown",
    *UNIQUE_KEYS,
    *REQUIRED_IDS,
    "feed_unknown",
]
VIOLATIONS_SCHEMA = {
    "rule": "string",
    "table_name": "string",
    "key": "string",
    "violations": "bigint",
}


def _violation_columns(
    rule: Column, table: str, keys: Sequence[str], count: Column
) -> list[Column]:
    return [
        rule.alias("rule"),
        lit(table).alias("table_name"),
        to_json(struct(*keys), {"ignoreNullFields": "false"}).alias("key"),
        count.cast("bigint").alias("violations"),
    ]


def _find_orphaned_facts(
    tables: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Check all five foreign keys in one scan of the fact table. Null keys are not violations."""
    facts = tables[FACT_TABLE]
    checks = [when(~in_calendar(col("actual_time"), settings), "fact_time_unknown")]
    for rule, (foreign_key, dimension, dim_column) in FACT_FOREIGN_KEYS.items():
        dim_keys = tables[dimension].select(col(dim_column).alias(dimension))
        facts = facts.join(dim_keys, col(foreign_key) == col(dimension), "left")
        checks.append(when(isnotnull(foreign_key) & isnull(dimension), rule))
    orphans = facts.filter(coalesce(*checks).isNotNull())
    violations = orphans.withColumn("rule", explode(array(*checks))).filter(
        isnotnull("rule")
    )
    return violations.select(
        _violation_columns(col("rule"), FACT_TABLE, ["id", *ARRIVAL_KEY], lit(1))
    )


def find_violations(
    tables: Mapping[str, DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each violating key as JSON, with its rule and the number of violating rows.

    ``tables`` maps table names to the facts, their dimensions and the staged timetables.
    """
    violations = [_find_orphaned_facts(tables, settings)]
    count = col("count")
    for rule, (table, keys) in UNIQUE_KEYS.items():
        duplicates = (
            tables[table].dropna(subset=keys).groupBy(keys).count().filter(count > 1)
        )
        violations.append(
            duplicates.select(_violation_columns(lit(rule), table, keys, count - 1))
        )
    for rule, (table, column) in REQUIRED_IDS.items():
        null_ids = tables[table].filter(isnull(column))
        violations.append(
            null_ids.select(
                _violation_columns(lit(rule), table, ["feed_id", column], lit(1))
            )
        )
    feed_ids = tables["gtfs_feeds"].select(col("id").alias("feed_id"))
    for table in (f"stg_gtfs_{name}" for name in FEED_FILES):
        orphans = (
            tables[table]
            .groupBy("feed_id")
            .count()
            .join(feed_ids, "feed_id", "left_anti")
        )
        violations.append(
            orphans.select(
                _violation_columns(lit("feed_unknown"), table, ["feed_id"], count)
            )
        )
    return reduce(DataFrame.unionByName, violations)


def violations_per_rule(violations: DataFrame) -> DataFrame:
    """Count the violating rows per rule, reporting 0 for rules that pass."""
    totals = violations.groupBy("rule").agg(F.sum("violations").alias("violations"))
    rules = create_labels_df(violations.sparkSession, "rule", RULES)
    return rules.join(totals, "rule", "left").select("rule", "violations").fillna(0)
