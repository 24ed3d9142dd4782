"""Set-based table maintenance on immutable snapshots: appends that skip key
conflicts, idempotent incremental loads, deletes with their cascades, key
remaps, area reassignment after moves, and a data-quality report.

Parquet has no UPDATE or MERGE, so each mutation is written as a join that
returns the next snapshot (or the rows to append), ready to be written to a
new path.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.functions.text import normalize_email
from courierflow.operators.placement import AreaIndex
from courierflow.schemas import JOB, JOB_DEFAULTS, LENGTH_LIMITS, REFERENCES, TABLES

EPOCH_MARK = datetime(1980, 1, 1)


def append_rows(target: DataFrame, staged: DataFrame, key: str, schema=JOB, defaults=JOB_DEFAULTS) -> tuple[DataFrame, DataFrame]:
    """Rows of ``staged`` whose key is absent from ``target``, with defaults
    filled for absent columns, and the staged rows skipped as conflicts."""
    cols = []
    for f in schema.fields:
        if f.name in staged.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    filled = staged.select(*cols)
    keys = target.select(key).distinct()
    return filled.join(keys, key, "left_anti"), filled.join(keys, key, "left_semi")


def load_high_water_mark(staged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Latest requested_at among loaded rows whose (requested_at, normalised
    email) pair also occurs among staged rows; 1980-01-01 when none."""
    def pair(df: DataFrame) -> DataFrame:
        return df.select("requested_at", normalize_email(F.col("account_email")).alias("_e"))

    hit = pair(loaded).join(pair(staged).distinct(), ["requested_at", "_e"], "left_semi")
    return hit.agg(F.coalesce(F.max("requested_at"), F.lit(EPOCH_MARK).cast("timestamp")).alias("mark"))


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """``left`` minus ``right`` counting copies: a row k times in left and j
    times in right appears max(k - j, 0) times (SQL EXCEPT ALL)."""
    return left.exceptAll(right)


def incremental_load(staged: DataFrame, loaded: DataFrame, as_of: datetime) -> DataFrame:
    """Staged rows to append: those requested between the high-water mark
    and as_of (inclusive) that the loaded table does not already hold,
    copy for copy. Appending them and rerunning yields nothing."""
    mark = load_high_water_mark(staged, loaded).first()["mark"]
    inside = (F.col("requested_at") <= F.lit(as_of)) & (F.col("requested_at") >= F.lit(mark))
    return multiset_difference(staged.filter(inside), loaded.select(*staged.columns).filter(inside))


def cascade_delete(drivers: DataFrame, delete_ids: DataFrame, states: DataFrame, positions: DataFrame) -> DataFrame:
    """Delete couriers unless jobs still reference them; a deleted courier's
    stored position goes with it. One row per courier asked to be deleted."""
    ids = delete_ids.select("driver_id").distinct()
    refs = states.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(F.count(F.lit(1)).alias("referencing_jobs"))
    has_pos = positions.select("driver_id").distinct().withColumn("_pos", F.lit(True))
    out = ids.join(refs, "driver_id", "left").join(has_pos, "driver_id", "left")
    n = F.coalesce(F.col("referencing_jobs"), F.lit(0)).cast("bigint")
    deleted = n == 0
    return out.select(
        "driver_id",
        n.alias("referencing_jobs"),
        deleted.alias("deleted"),
        F.when(deleted & F.col("_pos").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("positions_removed"),
    )


def apply_cascade_delete(drivers: DataFrame, positions: DataFrame, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next snapshots of the courier and position tables."""
    gone = decisions.filter("deleted").select("driver_id")
    return drivers.join(gone, "driver_id", "left_anti"), positions.join(gone, "driver_id", "left_anti")


def remap_keys(child: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Carry changed ids into a child table: mapped where the mapping has the
    old id, unchanged where it does not, NULL stays NULL."""
    m = mapping.select(F.col("old_id").alias(column), F.col("new_id").alias("_new"))
    return child.join(m, column, "left").withColumn(column, F.coalesce(F.col("_new"), F.col(column))).drop("_new")


def reassign_moved(old_places: DataFrame, new_points: DataFrame, index: AreaIndex) -> DataFrame:
    """Recompute the area only for restaurants whose point changed; unmoved
    restaurants keep their stored area without a containment test."""
    old = old_places.select("restaurant_id", F.col("x").alias("_ox"), F.col("y").alias("_oy"), F.col("area_id").alias("old_area_id"))
    j = new_points.select("restaurant_id", "x", "y").join(old, "restaurant_id")
    moved = ~(F.col("x").eqNullSafe(F.col("_ox")) & F.col("y").eqNullSafe(F.col("_oy")))
    j = j.withColumn("moved", moved)
    changed = index.place(j.filter("moved")).select("restaurant_id", "moved", "old_area_id", "area_id")
    kept = j.filter(~F.col("moved")).select("restaurant_id", "moved", "old_area_id", F.col("old_area_id").alias("area_id"))
    return changed.unionByName(kept)


RANGE_CHECKS = [
    ("delivery_requests", "pickup_in_min", "pickup_in_min < 0"),
    ("delivery_requests", "payment_due", "payment_due < 0"),
    ("delivery_requests", "package_size", "package_size < 1"),
    ("job_events", "status_id", "NOT status_id BETWEEN 1 AND 5"),
]


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of duplicate keys, over-long text, out-of-range values and
    dangling references, one row per check (zero counts included).

    Each table is scanned once for all of its row checks (one aggregate with
    a column per check, then unpivoted); each reference check is one anti
    join against the parent's distinct keys."""
    parts: list[DataFrame] = []
    for name, schema in TABLES.items():
        key = schema.fields[0].name
        checks = [("duplicate_key", key, F.count(F.lit(1)) - F.countDistinct(key))]
        checks += [("too_long", c, F.count_if(F.length(c) > n)) for t, c, n in LENGTH_LIMITS if t == name]
        checks += [("out_of_range", c, F.count_if(F.expr(cond))) for t, c, cond in RANGE_CHECKS if t == name]
        agg = tables[name].agg(*[v.cast("bigint").alias(f"v{i}") for i, (_, _, v) in enumerate(checks)])
        rows = F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"v{i}").alias("violations"))
            for i, (rule, col, _) in enumerate(checks)
        ])
        parts.append(agg.select(F.explode(rows).alias("r")).select(
            F.lit(name).alias("table_name"), "r.rule", "r.column_name", "r.violations"
        ))
    for child, column, parent, pkey in REFERENCES:
        keys = tables[parent].select(F.col(pkey).alias(column)).distinct()
        dangling = tables[child].filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(dangling.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(child).alias("table_name"), F.lit("missing_reference").alias("rule"), F.lit(column).alias("column_name"),
            "violations",
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def courier_sample(couriers: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Reproducible sample of exactly n distinct couriers: the n smallest
    md5('<seed>:<driver_id>') values, ranked from 1. The limit is applied per
    partition first, so only n rows per partition reach the final sort."""
    ids = couriers.select("driver_id").distinct()
    keyed = ids.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("driver_id").cast("string"))))
    w = Window.orderBy("_h", "driver_id")
    return keyed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "driver_id", F.col("rank").cast("int")
    )


def model_state_upsert(saved: DataFrame, updates: DataFrame) -> DataFrame:
    """One model per area: an update replaces the saved row only when it
    carries learned state and has seen a later hour (or the saved one has
    seen none); areas only in the updates take the update."""
    s = saved.alias("s")
    u = updates.alias("u")
    j = s.join(u, F.col("s.area_id") == F.col("u.area_id"), "full_outer")
    take_update = F.col("s.area_id").isNull() | (
        F.col("u.area_id").isNotNull()
        & F.col("u.state").isNotNull()
        & (F.col("s.last_hour").isNull() | (F.col("u.last_hour") > F.col("s.last_hour")))
    )
    cols = ("area_id", "kind", "params", "state", "last_hour")
    return j.select(*[F.when(take_update, F.col(f"u.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols])
