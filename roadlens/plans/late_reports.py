"""How many accidents a month will have once its late reports are in.

Reports arrive up to years after the accident, so recent months look safer than
they are. How counts of older months grew from one month of delay to the next
(the chain-ladder method of insurers) tells how the recent ones will grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.calendar import parse_date
from roadlens.plans.context import Inputs
from roadlens.plans.exports import combined_reports, merge_pending_exports
from roadlens.session import settle


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def completed_counts(arrivals: DataFrame, last: DataFrame) -> DataFrame:
    """Reports so far and expected in the end, per accident month.

    ``arrivals``: ``accident`` and ``arrival``, month numbers of one report
    each; null and later ones than ``last.last`` (one row) are left out. Returns ``month``,
    ``age`` in months, ``n`` and ``estimate`` (null where ``n`` is 0), for all months from the earliest accident on.
    """
    dated = arrivals.crossJoin(F.broadcast(last)).where("accident <= last and arrival <= last")
    delay = F.greatest(F.lit(0), F.col("arrival") - F.col("accident")).alias("delay")
    # From here on there are at most as many rows as pairs of months.
    cells = settle(dated.groupBy((F.col("last") - F.col("accident")).alias("age"), delay).agg(F.count("*").alias("n")), "delays")

    steps = cells.where("age > 0").withColumn("step", F.explode(F.sequence(F.lit(0), F.col("age") - 1)))
    within, next_month = (F.sum(F.when(F.col("delay") <= F.col("step") + more, F.col("n"))) for more in (0, 1))
    growth = steps.groupBy("step").agg(F.coalesce(F.try_divide(next_month, within), F.lit(1.0)).alias("growth"))

    ages = cells.agg(F.max("age").alias("oldest")).where("oldest is not null").crossJoin(F.broadcast(last)).select(
        "last", "oldest", F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("age"))
    ahead = ages.where("age < oldest").select("age", F.explode(F.sequence(F.col("age"), F.col("oldest") - 1)).alias("step"))
    factors = ahead.join(growth, "step").groupBy("age").agg(F.product("growth").alias("factor"))
    so_far = ages.join(cells.groupBy("age").agg(F.sum("n").alias("n")), "age", "left").join(factors, "age", "left")
    number = F.col("last") - F.col("age")
    return so_far.select(
        F.make_date(F.floor(number / 12).cast("int"), number % 12 + 1, F.lit(1)).alias("month"), "age", F.coalesce("n", F.lit(0)).alias("n"),
        (F.col("n") * F.coalesce("factor", F.lit(1.0))).alias("estimate"))


def late_report_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents of every month so far, and how many to expect once late reports are in.

    A report arrives with the earliest export that has it; its date is that of
    its current version. The month of the latest export is still filling up, so months end before it.
    """
    inputs = Inputs(spark, data_dir)
    exported = inputs.files.select("export_id", "exported_at")
    first = combined_reports(spark, data_dir).select("report_id", "export_id").join(exported, "export_id").groupBy("report_id").agg(
        month_number(F.min("exported_at")).alias("arrival"))
    current = merge_pending_exports(spark, data_dir).select("report_id", month_number(parse_date(F.col("accidentDate"))).alias("accident"))
    return completed_counts(current.join(first, "report_id"), exported.agg((month_number(F.max("exported_at")) - 1).alias("last")))
