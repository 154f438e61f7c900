"""Integrity checks for the dimension tables and the fact tables' links.

Spark's Parquet tables enforce no keys, checks or widths, so these rules
run as queries.  Each check returns violation rows ``(table_name, rule,
row_key)`` and scans each table once: the failing rules of a row are built
as an array and exploded, so a clean table produces nothing and a dirty one
produces one row per failed rule.  Foreign-key checks are anti-joins
against the parent's distinct keys; Spark broadcasts a parent when its
measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.schemas import (
    DIMENSION_KEYS,
    DOMAINS,
    FOREIGN_KEYS,
    RANGES,
    REQUIRED_COLUMNS,
    WIDTHS,
)

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]


def _key_text(table: str) -> Column:
    return F.col(DIMENSION_KEYS[table]).cast("string")


def _explode_rules(df: DataFrame, table: str, rules: list[Column]) -> DataFrame:
    """One row per (input row, failing rule); ``rules`` are NULL where the rule passes."""
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")
    failing = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(failing).alias("rule"),
        _key_text(table).alias("row_key"),
    )


def not_null_rules(table: str, df: DataFrame) -> list[Column]:
    return [
        F.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
        for c in REQUIRED_COLUMNS.get(table, [])
        if c in df.columns
    ]


def domain_rules(table: str, df: DataFrame) -> list[Column]:
    rules = [
        F.when(~F.col(c).isin(*allowed), F.lit(f"domain:{c}"))
        for c, allowed in DOMAINS.get(table, {}).items()
        if c in df.columns
    ]
    rules += [
        F.when(~F.col(c).between(lo, hi), F.lit(f"domain:{c}"))
        for c, (lo, hi) in RANGES.get(table, {}).items()
        if c in df.columns
    ]
    return rules


def width_rules(table: str, df: DataFrame) -> list[Column]:
    return [
        F.when(F.char_length(F.col(c)) > width, F.lit(f"width:{c}"))
        for c, width in WIDTHS.get(table, {}).items()
        if c in df.columns
    ]


def _check(tables: Mapping[str, DataFrame], rule_fn) -> DataFrame:
    parts = [_explode_rules(df, t, rule_fn(t, df)) for t, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows lacking a required value: each table's key, team name, abbreviation,
    season, and a game's date and season.  Blank text is not NULL."""
    return _check(tables, not_null_rules)


def check_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose coded values fall outside their allowed sets (exact match; NULL passes)."""
    return _check(tables, domain_rules)


def check_widths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose text is longer (in characters) than its declared width."""
    return _check(tables, width_rules)


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values that are NULL or shared by several rows.

    ``distinct_versions`` counts distinct whole rows under the key (exact
    repeats give 1).  Computed in two algebraic steps -- rows per (key,
    whole row), then per key -- so no distinct aggregate is needed and a
    heavily repeated key is combined map-side.
    """
    parts = []
    for table, df in tables.items():
        key = DIMENSION_KEYS[table]
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (
            versions.groupBy(key)
            .agg(F.sum("_n").cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col(key).isNull() | (F.col("occurrences") > 1))
        )
        parts.append(
            per_key.select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "occurrences",
                "distinct_versions",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row.

    Parent rows count even when they fail other checks.  Output adds the
    ``missing_value``.
    """
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        c = tables[child]
        keys = tables[parent].select(F.col(pcol).alias("_parent_key")).distinct()
        orphans = c.where(F.col(col).isNotNull()).join(
            keys, F.col(col) == F.col("_parent_key"), "left_anti"
        )
        parts.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(f"fk:{col}").alias("rule"),
                _key_text(child).alias("row_key"),
                F.col(col).cast("bigint").alias("missing_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_fact_links(pitches: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Undeclared fact links without a parent: batter and pitcher ids with no
    players row, game ids with no games row, with the pitches carrying each.

    One scan counts the pitches of every link and value (partially first, so the
    busiest pitcher is pre-combined); what no parent has remains.
    """
    links = [
        ("pitches.batter_id", "batter_id", players, "player_id"),
        ("pitches.pitcher_id", "pitcher_id", players, "player_id"),
        ("pitches.game_id", "game_id", games, "game_id"),
    ]
    values = F.array(
        *(F.struct(F.lit(link).alias("link"), F.col(c).cast("bigint").alias("missing_value")) for link, c, _, _ in links)
    )
    counts = (
        pitches.select(F.inline(values)).where("missing_value IS NOT NULL")
        .groupBy("link", "missing_value")
        .agg(F.count(F.lit(1)).alias("pitches"))
    )
    parents = [p.select(F.lit(link).alias("link"), F.col(c).cast("bigint").alias("missing_value")) for link, _, p, c in links]
    return counts.join(parents[0].union(parents[1]).union(parents[2]).distinct(), ["link", "missing_value"], "left_anti")


def audit_lineup_coverage(at_bats: DataFrame, lineups: DataFrame) -> DataFrame:
    """(game, batter) pairs with plate appearances but no lineup row for that game."""
    listed = lineups.select(
        F.col("game_id").cast("bigint").alias("game_id"),
        F.col("player_id").cast("bigint").alias("batter_id"),
    ).distinct()
    return (
        at_bats.groupBy("game_id", "batter_id")
        .agg(F.count(F.lit(1)).alias("plate_appearances"))
        .join(listed, ["game_id", "batter_id"], "left_anti")
        .orderBy("game_id", "batter_id")
    )
