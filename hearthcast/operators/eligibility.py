"""Eligibility of places in the wide price table.

A place is eligible when, in this order:
  1. ``State`` equals the state code exactly (case and spaces significant);
     without a ``State`` column, upper-cased ``StateName`` equals the state name;
  2. ``Metro`` is non-null and holds a character that is not white space;
  3. at least ``min_months`` month cells hold a number that is not NaN;
  4. among places passing 1-3, its exact ``Metro`` text has at least
     ``min_group`` distinct non-null ``RegionName`` values.

Rules 1-3 are row-local and run as one filter over the wide rows without a
shuffle. Rule 4 needs a count per metro: names are pre-aggregated map-side,
and only the small table of kept metros is sent to the wide rows. Copies are
found by their ids alone, so wide rows move only where an id repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.keys import has_text
from hearthcast.sources.wide import month_columns, quote

STATE_CODE = "TX"
STATE_NAME = "TEXAS"
MIN_MONTHS = 60
MIN_GROUP = 3


def months_observed(columns: list[str]) -> Column:
    """Number of month cells holding a number that is not NaN.

    Written as one SQL expression over an array of the month cells, which
    stays small for hundreds of months and costs one planner call. Empty cells
    become NaN and are removed together, which is compiled, unlike a filter function called per cell.
    """
    nan = "double('NaN')"
    cells = "array(" + ", ".join(f"coalesce({quote(m.name)}, {nan})" for m in month_columns(columns)) + ")"
    return F.expr(f"size(array_remove({cells}, {nan}))")


def state_rule(wide: DataFrame, code: str = STATE_CODE, name: str = STATE_NAME) -> Column:
    if "State" in wide.columns:
        return F.coalesce(F.col("State") == F.lit(code), F.lit(False))
    if "StateName" in wide.columns:
        return F.coalesce(F.upper(F.col("StateName")) == F.lit(name), F.lit(False))
    raise ValueError("the wide table has neither a State nor a StateName column")


def metro_rule(wide: DataFrame) -> Column:
    if "Metro" not in wide.columns:
        return F.lit(True)
    return has_text("Metro")


def with_rule_flags(
    wide: DataFrame, min_months: int = MIN_MONTHS, state: str = STATE_CODE
) -> DataFrame:
    """Add months_observed and the three row-local rule flags."""
    return wide.withColumns(
        {
            "months_observed": months_observed(wide.columns),
            "_state_ok": state_rule(wide, state),
            "_metro_ok": metro_rule(wide),
        }
    ).withColumn("_history_ok", F.col("months_observed") >= F.lit(min_months))


def passing_row_rules(wide: DataFrame, min_months: int = MIN_MONTHS, state: str = STATE_CODE) -> DataFrame:
    """Rows passing rules 1-3, with months_observed added.

    The state code and a non-null metro are first required with plain
    comparisons, which Parquet pushdown understands, so the scan can skip
    row groups of other states before any month cell is read.
    """
    if "State" in wide.columns:
        wide = wide.filter(F.col("State") == F.lit(state))
    if "Metro" in wide.columns:
        wide = wide.filter(F.col("Metro").isNotNull())
    flagged = with_rule_flags(wide, min_months, state)
    return flagged.filter(F.col("_state_ok") & F.col("_metro_ok") & F.col("_history_ok")).drop(
        "_state_ok", "_metro_ok", "_history_ok"
    )


def metro_members(rows: DataFrame) -> DataFrame:
    """Distinct non-null place names and distinct places per exact metro text."""
    return rows.groupBy("Metro").agg(
        F.count_distinct("RegionName").alias("members"),
        F.count_distinct("RegionID").alias("places"),
    )


def eligible_places(
    wide: DataFrame,
    min_months: int = MIN_MONTHS,
    min_group: int = MIN_GROUP,
    state: str = STATE_CODE,
) -> DataFrame:
    """Wide rows of eligible places, all input columns plus months_observed; copies of a row appear once."""
    kept = None
    if "Metro" in wide.columns:
        kept = (
            passing_row_rules(wide, min_months, state)
            .groupBy("Metro")
            .agg(F.count_distinct("RegionName").alias("_members"))
            .filter(F.col("_members") >= F.lit(min_group))
            .select("Metro")
        )

    def chosen(rows: DataFrame) -> DataFrame:
        passing = passing_row_rules(rows, min_months, state)
        return passing if kept is None else passing.join(F.broadcast(kept), on="Metro", how="left_semi")

    repeated = F.broadcast(wide.groupBy(F.col("RegionID").alias("_id")).count().where("count > 1").select("_id"))
    same_id = F.col("RegionID").eqNullSafe(F.col("_id"))
    once = chosen(wide.join(repeated, same_id, "left_anti"))
    copies = chosen(wide.join(repeated, same_id, "left_semi")).dropDuplicates(["RegionID"])
    return once.union(copies.select(*once.columns)).select(*wide.columns, "months_observed")


def eligibility_audit(
    wide: DataFrame,
    min_months: int = MIN_MONTHS,
    min_group: int = MIN_GROUP,
    state: str = STATE_CODE,
) -> DataFrame:
    """For every distinct place, the first rule that removes it, or 'eligible'."""
    flagged = with_rule_flags(
        wide.select("RegionID", "RegionName", "State", "Metro", *[m.name for m in month_columns(wide.columns)]),
        min_months,
        state,
    ).select("RegionID", "RegionName", "State", "Metro", "months_observed", "_state_ok", "_metro_ok", "_history_ok")
    places = flagged.dropDuplicates(["RegionID"])
    members = (
        places.filter(F.col("_state_ok") & F.col("_metro_ok") & F.col("_history_ok"))
        .groupBy("Metro")
        .agg(F.count_distinct("RegionName").alias("_members"))
    )
    joined = places.join(members, on="Metro", how="left")
    metro_count = F.when(F.col("_metro_ok"), F.coalesce(F.col("_members"), F.lit(0).cast("bigint")))
    reason = (
        F.when(~F.col("_state_ok"), "state")
        .when(~F.col("_metro_ok"), "metro_blank")
        .when(~F.col("_history_ok"), "short_history")
        .when(metro_count < F.lit(min_group), "small_metro")
        .otherwise("eligible")
    )
    return joined.select(
        "RegionID",
        "State",
        "Metro",
        "months_observed",
        metro_count.alias("metro_members"),
        reason.alias("reason"),
    )


def metro_city_counts(
    wide: DataFrame, min_months: int = MIN_MONTHS, min_group: int = MIN_GROUP, state: str = STATE_CODE
) -> DataFrame:
    """Members and places per exact metro text among places passing rules 1-3."""
    cols = ["RegionID", "RegionName", "State", "Metro", *[m.name for m in month_columns(wide.columns)]]
    passing = passing_row_rules(wide.select(*cols), min_months, state)
    return metro_members(passing).withColumn("kept", F.col("members") >= F.lit(min_group))


def approx_metro_city_counts(wide: DataFrame, exact_below: int = 20, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct place names per exact metro text, over all rows.

    One pass computes a HyperLogLog estimate and the exact row count per
    metro. Metros whose estimate could be below ``exact_below`` are then
    counted exactly, on their rows only: for small sets a sketch can be off by
    a collision, and a recount there is cheap because those metros are small.
    """
    base = wide.select("Metro", "RegionName")
    est = base.groupBy("Metro").agg(
        F.approx_count_distinct("RegionName", rsd).alias("_approx"),
        F.count(F.lit(1)).alias("rows"),
    )
    # A margin well beyond the sketch error selects every metro that may be small.
    margin = 2 * exact_below
    small = est.filter(F.col("_approx") < F.lit(margin)).select("Metro")
    exact = (
        base.join(small, base["Metro"].eqNullSafe(small["Metro"]), "left_semi")
        .groupBy("Metro")
        .agg(F.count_distinct("RegionName").alias("_exact"))
    )
    out = est.join(exact, est["Metro"].eqNullSafe(exact["Metro"]), "left").select(
        est["Metro"],
        F.coalesce(exact["_exact"], est["_approx"]).cast("bigint").alias("approx_members"),
        est["rows"].cast("bigint").alias("rows"),
    )
    return out


def duplicate_region_rows(wide: DataFrame) -> DataFrame:
    """Place ids occurring in two or more rows, and whether all copies agree.

    Ids are counted first, from their column alone, so only the rows of ids
    that repeat are read and shuffled whole. Copies agree when the smallest and
    the largest row of the id are equal under Spark's total ordering, in which
    null equals null and NaN equals NaN.
    """
    others = [c for c in wide.columns if c != "RegionID"]
    row = F.expr("struct(" + ", ".join(quote(c) for c in others) + ")")
    repeated = wide.groupBy("RegionID").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)
    return (
        wide.join(repeated.select(F.col("RegionID").alias("_id")), F.col("RegionID").eqNullSafe(F.col("_id")), "left_semi")
        .groupBy("RegionID")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .select("RegionID", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )
