"""Work in progress per day, counted from the days on which cases begin and end.

A case adds one on its first day and takes it back on the day after its last; a running sum of the two
gives the cases in progress. So a case costs two small rows, however long it stays open, and only
totals per team and day are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_literal
from ledgerlens.functions.rules import DEFAULT_SLA_HOURS, is_sla_breach, sla_threshold
from ledgerlens.operators.current_state import one_row_per_key


def team_workload_daily(cases: DataFrame, as_of, sla_hours: Mapping[str, int] = DEFAULT_SLA_HOURS) -> DataFrame:
    """Per ``day`` and ``assigned_team``: cases in progress, cases opened, and how many of those breached their SLA.

    A case is in progress from its creation until ``resolution_hours`` later, on every day it touches.
    Without hours, a Resolved case counts on its first day only, any other until the day of ``as_of``.
    Rows sharing a case id are copies. A missing team is a team. Days without cases have no row.
    """
    opened = F.col("created_date").cast("date")
    end = F.timestamp_add("HOUR", F.col("resolution_hours"), F.col("created_date"))
    # The last day is that of the moment before the end: a case that ends at midnight isn't there the next day.
    last = F.when(F.col("resolution_hours").isNotNull(), F.timestamp_add("MICROSECOND", F.lit(-1), end).cast("date")) \
        .when(F.col("status") == "Resolved", opened)
    breached = is_sla_breach(F.col("resolution_hours"), sla_threshold(F.col("priority"), sla_hours))
    events = (
        one_row_per_key(cases.select("case_id", "assigned_team", "created_date", "resolution_hours", "status", "priority"), "case_id")
        .where(F.col("created_date").isNotNull())
        .select("assigned_team", F.when(last.isNull() | (last >= opened), 1).otherwise(0).alias("counts"), opened.alias("first"),
                F.date_add(last, 1).alias("after"), breached.cast("int").alias("breached"))
        .select("assigned_team", F.explode(F.array(
            F.struct(F.col("first").alias("day"), F.col("counts").alias("change"), F.lit(1).alias("opened"), "breached"),
            F.struct(F.col("after").alias("day"), (-F.col("counts")).alias("change"), F.lit(0).alias("opened"), F.lit(0).alias("breached")),
        )).alias("e"))
        .where(F.col("e.day") <= date_literal(as_of)))
    days = events.groupBy("assigned_team", "e.day").agg(
        F.sum("e.change").alias("change"), F.sum("e.opened").alias("cases_opened"), F.sum("e.breached").alias("opened_breached"))
    team = Window.partitionBy("assigned_team").orderBy("day")
    running = days.withColumn("cases_in_progress", F.sum("change").over(team)).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("day").over(team), 1), date_literal(as_of)))
    # Nothing changes up to the next event, so the days between repeat the count.
    each = running.withColumn("on", F.explode(F.when(F.col("cases_in_progress") > 0, F.sequence("day", "until")).otherwise(F.array("day"))))
    same = F.col("on") == F.col("day")
    return each.select(
        F.col("on").alias("day"), "assigned_team", "cases_in_progress", F.when(same, F.col("cases_opened")).otherwise(0).alias("cases_opened"),
        F.when(same, F.col("opened_breached")).otherwise(0).alias("opened_breached"),
    ).where((F.col("cases_in_progress") > 0) | (F.col("cases_opened") > 0))
