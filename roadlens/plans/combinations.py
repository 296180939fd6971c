"""Combinations of circumstances under which accidents end severely most often.

Reports are first counted per distinct set of circumstances. Everything after
that works on those counts, whose number depends on how many causes, types and
districts there are, not on how many reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.text import one_spelling
from roadlens.plans.context import CLEAN_ACCIDENTS_CTE, Inputs, rule_case_sql
from roadlens.plans.severity import SHOWN_DISTRICT_SQL
from roadlens.session import settle

CONDITIONS = ["Simple_Cause", "Simple_Type", "district", "DayOfWeek", "Hour", "Is_Intersection"]


def combination_counts(accidents: DataFrame, conditions: list[str]) -> DataFrame:
    """Accidents ``n`` and severe ones ``n_severe`` for every combination of the conditions.

    A condition left open is null. Accidents that lack a value meet no
    combination that sets it.
    """
    cells = accidents.groupBy(*conditions).agg(F.count("*").alias("n"), F.sum("Is_Severe").alias("n_severe"))
    known = [(F.grouping(name) == 1) | F.col(name).isNotNull() for name in conditions]
    counts = cells.cube(*conditions).agg(F.sum("n").alias("n"), F.sum("n_severe").alias("n_severe"),
                                         *[condition.alias(f"_known{i}") for i, condition in enumerate(known)])
    return counts.where(" and ".join(f"_known{i}" for i in range(len(known)))).select(*conditions, "n", "n_severe")


def severe_beyond_parts(counts: DataFrame, conditions: list[str], min_count: int = 20, deviations: float = 3.0) -> DataFrame:
    """Combinations whose severe share stands out against every simpler combination that they are part of.

    A share p among n accidents stands out against q if it is more than
    ``deviations`` standard errors of q above it. ``counts`` comes from
    :func:`combination_counts`; combinations of fewer than ``min_count``
    accidents are left out. ``lift`` is the severe share over that of all accidents.
    """
    counts = settle(counts.withColumns({"key": F.struct(*conditions), "share": F.col("n_severe") / F.col("n")}), "combinations")
    everything = counts.where(" and ".join(f"{name} is null" for name in conditions)).select(F.col("share").alias("overall"))  # one row
    candidates = counts.where(F.col("n") >= min_count).crossJoin(F.broadcast(everything)).where("share > overall")

    opened = F.array(*[
        F.struct(*[(F.col(name) if kept >> i & 1 else F.lit(None).cast(counts.schema[name].dataType)).alias(name) for i, name in enumerate(conditions)])
        for kept in range(2 ** len(conditions) - 1)
    ])
    simpler = candidates.select("key", "n", "share", F.explode(F.array_distinct(opened)).alias("part")).where("part != key")
    rates = counts.select(F.col("key").alias("part"), F.col("share").alias("q"))
    limit = F.lit(deviations) * F.sqrt(F.col("q") * (1 - F.col("q")) / F.col("n"))
    beaten = simpler.join(rates, "part").groupBy("key").agg(F.bool_and(F.col("share") - F.col("q") > limit).alias("stands_out")).where("stands_out")
    return candidates.join(beaten.select("key"), "key", "left_semi").select(
        *conditions, "n", "n_severe", (F.col("n_severe") * 100.0 / F.col("n")).alias("severity_pct"), (F.col("share") / F.col("overall")).alias("lift"))


def severe_combinations(spark: SparkSession, data_dir: str, min_count: int = 20) -> DataFrame:
    """Where cause, type, district, time and junction together make accidents end severely more often than fewer of them do."""
    inputs = Inputs(spark, data_dir)
    cause = inputs.rule("CAUSE_DASHBOARD").expression(F.col("mainAccidentCause"))
    accidents = inputs.clean.withColumns({"Simple_Cause": cause, "district": one_spelling(F.col("district"))})
    return severe_beyond_parts(combination_counts(accidents, CONDITIONS), CONDITIONS, min_count)


SEVERE_COMBINATIONS_SQL = "WITH " + CLEAN_ACCIDENTS_CTE.strip() + """,
a AS (SELECT """ + rule_case_sql("CAUSE_DASHBOARD", "mainAccidentCause") + """ AS c, Simple_Type AS t,
        """ + SHOWN_DISTRICT_SQL + """ AS d, DayOfWeek AS w, Hour AS h, Is_Intersection AS i, Is_Severe AS s FROM clean_accidents),
g AS (SELECT c, t, d, w, h, i, count(*) AS n, sum(s) AS k, sum(s) / count(*) AS p FROM a GROUP BY CUBE (c, t, d, w, h, i)
      HAVING (grouping(w) = 1 OR w IS NOT NULL) AND (grouping(h) = 1 OR h IS NOT NULL)),
o AS (SELECT sum(s) / count(*) AS p FROM a)
SELECT c AS Simple_Cause, t AS Simple_Type, d AS district, w AS DayOfWeek, h AS Hour, i AS Is_Intersection, n, CAST(k AS BIGINT) AS n_severe,
  100.0 * k / n AS severity_pct, g.p / o.p AS lift
FROM g, o WHERE n >= 20 AND coalesce(c, t, d, w::VARCHAR, h::VARCHAR, i::VARCHAR) IS NOT NULL AND g.p > o.p AND NOT EXISTS (
  SELECT 1 FROM g AS q WHERE (q.c IS NULL OR q.c = g.c) AND (q.t IS NULL OR q.t = g.t) AND (q.d IS NULL OR q.d = g.d)
    AND (q.w IS NULL OR q.w = g.w) AND (q.h IS NULL OR q.h = g.h) AND (q.i IS NULL OR q.i = g.i)
    AND (q.c, q.t, q.d, q.w, q.h, q.i) IS DISTINCT FROM (g.c, g.t, g.d, g.w, g.h, g.i)
    AND g.p - q.p <= 3 * sqrt(q.p * (1 - q.p) / g.n))"""
