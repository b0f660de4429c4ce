"""Type-2 employee history.

The history tracks department, grade, manager and location (region). Applying
loads in order ends the current version of an employee whose tracked values
changed, opens a new version for every staged employee without a current one,
and finally backdates each employee's first version to 1900-01-01 so facts
older than the first load still find it.

Tracked values are compared trimmed, with NULL read as ``''``, so a current
version's tracked values always equal those of the employee's latest staged
row. A new version therefore starts exactly at an employee's first staged load
and at every later staged load whose tracked values differ from the previous
staged load's. :func:`build_history` uses that to build the whole history in
one pass partitioned by employee; :func:`apply_load` applies one load to a
stored history and gives the same rows and keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplestar.functions import business_key, null_as_empty
from peoplestar.operators.keys import next_key_start, sequential_ids
from peoplestar.sources.schemas import EMPLOYEE_HISTORY

OPEN_END = dt.date(9999, 12, 31)
BACKDATED_START = dt.date(1900, 1, 1)

# Extract column -> history column for the tracked attributes.
TRACKED = {
    "department": "department_id",
    "job_grade": "job_grade_id",
    "manager_id": "manager_id",
    "region": "location",
}


def staged_versions(accepted: DataFrame) -> DataFrame:
    """Accepted extract rows in history shape, with the creating load date.

    Accepted rows already carry trimmed employee ids.
    """
    return accepted.select(
        "employee_id",
        "first_name",
        "last_name",
        business_key("department").alias("department_id"),
        business_key("job_grade").alias("job_grade_id"),
        business_key("manager_id").alias("manager_id"),
        F.col("region").alias("location"),
        F.col("load_date").alias("_load"),
    )


def tracked_signature(prefix: str = "") -> F.Column:
    """Tracked values, trimmed and with NULL as '', as one comparable struct."""
    return F.struct(*[null_as_empty(prefix + c).alias(c) for c in TRACKED.values()])


def build_history(accepted: DataFrame, backdate: bool = True) -> DataFrame:
    """Type-2 history after applying every load of ``accepted`` in load-date order.

    One shuffle by employee id; each window partition holds one employee's
    staged rows (at most one per load). Keys are the 1-based position by
    (creating load, employee id).
    """
    staged = staged_versions(accepted)
    by_emp = Window.partitionBy("employee_id").orderBy("_load")
    opened = (
        staged.withColumn("_sig", tracked_signature())
        .withColumn("_prev", F.lag("_sig").over(by_emp))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_sig")))
    )
    nxt = F.lead("_load").over(by_emp)
    first = F.row_number().over(by_emp) == 1
    start = F.when(first, F.lit(BACKDATED_START)).otherwise(F.col("_load")) if backdate \
        else F.col("_load")
    versions = opened.select(
        "employee_id",
        "first_name",
        "last_name",
        "department_id",
        "job_grade_id",
        "manager_id",
        "location",
        "_load",
        start.alias("effective_start_date"),
        F.coalesce(nxt, F.lit(OPEN_END)).alias("effective_end_date"),
        nxt.isNull().alias("is_current"),
    )
    keyed = sequential_ids(versions, ["_load", "employee_id"], "employee_sk")
    return keyed.select(*EMPLOYEE_HISTORY.fieldNames())


def apply_load(
    history: DataFrame | None, staged_load: DataFrame, load_date: dt.date, backdate: bool = True
) -> DataFrame:
    """Apply one accepted load to a stored history and return the new history.

    ``staged_load`` holds the accepted extract rows of ``load_date``. Versions
    of employees absent from the load are left as they are; names are never
    updated. New keys continue after the largest key in ``history``.
    Re-applying a load that is already in the history changes nothing.
    """
    staged = staged_versions(staged_load).withColumn("_load", F.lit(load_date))
    if history is None:
        history = staged.sparkSession.createDataFrame([], EMPLOYEE_HISTORY)
    current = history.where("is_current")
    closed = history.where(~F.col("is_current"))

    cmp = staged.select(
        F.col("employee_id").alias("_eid"), tracked_signature().alias("_new_sig")
    )
    cur = current.join(cmp, current["employee_id"] == cmp["_eid"], "left")
    changed = F.col("_eid").isNotNull() & (tracked_signature() != F.col("_new_sig"))
    ended = cur.select(
        *[c for c in EMPLOYEE_HISTORY.fieldNames() if c not in ("effective_end_date", "is_current")],
        F.when(changed, F.lit(load_date)).otherwise(F.col("effective_end_date"))
        .alias("effective_end_date"),
        (~changed).alias("is_current"),
    )
    still_current = ended.where("is_current").select(F.col("employee_id").alias("_eid"))
    opened = staged.join(still_current, staged["employee_id"] == still_current["_eid"], "left_anti")
    known = history.select(F.col("employee_id").alias("_eid")).distinct()
    opened = opened.join(known.withColumn("_known", F.lit(True)),
                         opened["employee_id"] == known["_eid"], "left")
    start = (
        F.when(F.col("_known").isNull(), F.lit(BACKDATED_START)).otherwise(F.col("_load"))
        if backdate else F.col("_load")
    )
    new_rows = opened.select(
        "employee_id",
        "first_name",
        "last_name",
        "department_id",
        "job_grade_id",
        "manager_id",
        "location",
        "_load",
        start.alias("effective_start_date"),
        F.lit(OPEN_END).alias("effective_end_date"),
        F.lit(True).alias("is_current"),
    )
    keyed = sequential_ids(
        new_rows, ["employee_id"], "employee_sk", start=next_key_start(history, "employee_sk")
    ).select(*EMPLOYEE_HISTORY.fieldNames())
    return (
        closed.select(*EMPLOYEE_HISTORY.fieldNames())
        .unionByName(ended.select(*EMPLOYEE_HISTORY.fieldNames()))
        .unionByName(keyed)
    )


def in_force_on(date, start, end, bounds: str = "closed") -> F.Column:
    """Whether a version's validity interval holds a date: with both its ends, or without the last."""
    d, start, end = (F.col(c) if isinstance(c, str) else c for c in (date, start, end))
    if bounds == "closed":
        return d.between(start, end)
    if bounds == "half_open":
        return (start <= d) & (d < end)
    raise ValueError(f"bounds must be 'closed' or 'half_open', not {bounds!r}")


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    fact_key,
    fact_date,
    bounds: str = "closed",
    salt_buckets: int = 0,
) -> DataFrame:
    """Join each fact to the versions of its employee in force on ``fact_date``.

    ``bounds="closed"`` includes both interval ends, so a fact dated on a
    change day matches the ending and the starting version;
    ``"half_open"`` (start inclusive, end exclusive) matches at most one.
    This is an equi-join on the employee id with a range residual. Spark
    broadcasts a small history; otherwise it shuffles, and adaptive execution
    splits the partitions of hot employees. Where that is not wanted,
    ``salt_buckets`` > 1 spreads the rows of hot employees (see
    :func:`hot_keys`) over that many tasks, their versions being copied to each.
    """
    h = history.select(
        F.col("employee_id").alias("_h_eid"),
        "employee_sk",
        F.col("effective_start_date").alias("_h_start"),
        F.col("effective_end_date").alias("_h_end"),
    )
    d = F.col(fact_date) if isinstance(fact_date, str) else fact_date
    k = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    in_force = in_force_on(d, "_h_start", "_h_end", bounds)
    if salt_buckets > 1:
        hot = F.broadcast(hot_keys(facts, k).select(F.col("_hot_key"), F.lit(True).alias("_hot")))
        salted_facts = facts.join(hot, k == F.col("_hot_key"), "left").withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64(*facts.columns), F.lit(salt_buckets)))
            .otherwise(F.lit(0)),
        ).drop("_hot_key", "_hot")
        copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))) \
            .otherwise(F.array(F.lit(0)))
        salted_h = h.join(hot, F.col("_h_eid") == F.col("_hot_key"), "left").select(
            *h.columns, F.explode(copies).alias("_h_salt")
        )
        cond = (k == F.col("_h_eid")) & (F.col("_salt") == F.col("_h_salt")) & in_force
        return salted_facts.join(salted_h, cond, "inner").drop(
            "_h_eid", "_h_start", "_h_end", "_salt", "_h_salt"
        )
    return facts.join(h, (k == F.col("_h_eid")) & in_force, "inner").drop(
        "_h_eid", "_h_start", "_h_end"
    )


HOT_KEY_SAMPLE_FRACTION = 0.01
HOT_KEY_SHARE = 0.01


def hot_keys(facts: DataFrame, key, share: float = HOT_KEY_SHARE,
             fraction: float = HOT_KEY_SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """Keys holding at least ``share`` of a sample of ``facts``, column ``_hot_key``.

    At most ``1 / share`` keys can qualify, so the result is small by
    construction and safe to broadcast.
    """
    k = F.col(key) if isinstance(key, str) else key
    sample = facts.sample(fraction=fraction, seed=seed).select(k.alias("_hot_key"))
    total = sample.agg(F.count(F.lit(1))).scalar()
    counts = sample.groupBy("_hot_key").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= total * F.lit(share)).select("_hot_key")
