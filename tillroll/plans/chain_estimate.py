"""Revenue of the whole chain, estimated from the stores that report.

Only a sample of the chain sends register lines.  Stores are grouped by state,
each group's reporting stores stand for all its stores, and the spread between
them gives a 95% interval.  States with fewer than two reporting stores say
nothing about their spread, so they are estimated together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.sql_parts import SALES_CTE
from tillroll.session import materialize

FIRST_MONTH = "2016-01"
MONTHS = 6
Z_975 = 1.96
# Sums of doubles differ in later places from run to run, with the order of their parts.
PLACES = 8


def _months(first: str, months: int) -> list[str]:
    year, month = map(int, first.split("-"))
    return [f"{year + (month - 1 + k) // 12}-{(month - 1 + k) % 12 + 1:02d}" for k in range(months)]


def store_months(sales: DataFrame, first: str = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """One row per store with sales in the period: its gross in each month, zeros included."""
    names = _months(first, months)
    month = F.date_format("sale_date", "yyyy-MM")
    per_store = (sales.withColumn("_month", month).where(F.col("_month").isin(names)).groupBy("phrmcy_nbr")
                 .agg(*[F.sum(F.when(F.col("_month") == name, F.col("gross"))).alias(name) for name in names]))
    return per_store.select("phrmcy_nbr", F.array(*[F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(0.0)) for name in names]).alias("gross"))


def reporting_weights(reporting: DataFrame, phrmcy_master: DataFrame) -> DataFrame:
    """Reporting master stores with their group and how many stores of the chain each stands for.

    Returns ``store_id, group, master_stores, reporting_stores, weight``.  Groups
    are states (upper case, no outer blanks, null as empty).  Those with fewer
    than two reporting stores form one group, ``pool``, which takes in the group with
    the fewest reporting stores if it still has fewer than two.
    """
    own = reporting.select(F.col("phrmcy_nbr").alias("_store")).distinct().withColumn("reports", F.lit(True))
    stores = phrmcy_master.select("phrmcy_nbr", F.upper(F.trim(F.coalesce("st_cd", F.lit("")))).alias("state"))
    known = materialize(stores.join(own, F.col("phrmcy_nbr") == F.col("_store"), "left").select("phrmcy_nbr", "state", "reports"))
    states = known.groupBy("state").agg(F.count("*").alias("master"), F.count("reports").alias("n"))
    # From here on there is one row per state code.
    everything = Window.partitionBy()
    few = F.col("n") < 2
    pooled = states.select("*", F.sum(F.when(few, F.col("n"))).over(everything).alias("pool"),
                           F.row_number().over(Window.partitionBy(few).orderBy("n", "state")).alias("place"))
    joins = few | ((F.col("place") == 1) & (F.col("pool") < 2))
    groups = pooled.withColumn("group", F.when(joins, "pool").otherwise(F.col("state")))
    within = Window.partitionBy("group")
    groups = groups.select("state", "group", F.sum("master").over(within).alias("master_stores"), F.sum("n").over(within).alias("reporting_stores"))
    return (known.where("reports").join(groups, "state")
            .select(F.col("phrmcy_nbr").alias("store_id"), "group", "master_stores", "reporting_stores",
                    (F.col("master_stores") / F.col("reporting_stores")).alias("weight")))


def chain_revenue_estimate(months: DataFrame, weights: DataFrame, first: str = FIRST_MONTH) -> DataFrame:
    """Gross of the chain per month, and of an average month, with a 95% interval.

    ``months`` comes from :func:`store_months` and ``weights`` from
    :func:`reporting_weights`.  Returns ``month, reported, estimate, lower,
    upper``; no rows if fewer than two stores report.
    """
    names = _months(first, MONTHS)
    mean = F.aggregate("gross", F.lit(0.0), lambda total, x: total + x) / len(names)
    per_month = F.explode(F.arrays_zip(F.array(*map(F.lit, [*names, "average"])).alias("month"), F.concat("gross", F.array(mean)).alias("x")))
    rows = (months.join(weights, F.col("phrmcy_nbr") == F.col("store_id"))
            .select("group", "master_stores", "reporting_stores", per_month.alias("one")))
    size, n = F.col("master_stores"), F.col("reporting_stores")
    groups = (rows.where(n >= 2).groupBy("one.month", "group", "master_stores", "reporting_stores")
              .agg(F.sum("one.x").alias("reported"), (size * F.avg("one.x")).alias("estimate"),
                   (size * size * (1 - n / size) * F.var_samp("one.x") / n).alias("variance")))
    margin = Z_975 * F.sqrt(F.sum("variance"))
    amounts = {"reported": F.col("reported"), "estimate": F.col("estimate"), "lower": F.col("estimate") - F.col("margin"),
               "upper": F.col("estimate") + F.col("margin")}
    return (groups.groupBy("month").agg(F.sum("reported").alias("reported"), F.sum("estimate").alias("estimate"), margin.alias("margin"))
            .select("month", *[F.round(amount, PLACES).alias(name) for name, amount in amounts.items()]))


# Reference SQL: what the estimate returns.

CHAIN_REVENUE_ESTIMATE_SQL = f"""
WITH {SALES_CTE},
x AS (SELECT phrmcy_nbr, strftime(sale_date, '%Y-%m') AS month, SUM(gross) AS gross FROM sales
      WHERE sale_date BETWEEN DATE '2016-01-01' AND DATE '2016-06-30' GROUP BY ALL),
stores AS (SELECT phrmcy_nbr, upper(trim(coalesce(st_cd, ''), ' ')) AS state,
                  phrmcy_nbr IN (SELECT phrmcy_nbr FROM x) AS reports FROM phrmcy_master),
states AS (SELECT state, count_if(reports) AS n FROM stores GROUP BY state),
pool AS (SELECT state FROM states WHERE n < 2 UNION
         (SELECT state FROM states WHERE n >= 2 AND (SELECT SUM(n) FROM states WHERE n < 2) < 2 ORDER BY n, state LIMIT 1)),
grouped AS (SELECT phrmcy_nbr, reports, CASE WHEN state IN (FROM pool) THEN NULL ELSE state END AS g FROM stores),
sizes AS (SELECT g, COUNT(*) AS big, count_if(reports) AS n FROM grouped GROUP BY g),
months AS (SELECT strftime(DATE '2016-01-01' + to_months(CAST(k AS INT)), '%Y-%m') AS month FROM range(6) r(k)),
own AS (SELECT g.phrmcy_nbr, g.g, m.month, CAST(coalesce(x.gross, 0) AS DOUBLE) AS x
        FROM grouped g CROSS JOIN months m LEFT JOIN x ON x.phrmcy_nbr = g.phrmcy_nbr AND x.month = m.month WHERE g.reports),
every AS (FROM own UNION ALL SELECT phrmcy_nbr, any_value(g), 'average', SUM(x) / 6 FROM own GROUP BY phrmcy_nbr),
parts AS (SELECT e.month, SUM(x) AS reported, s.big * AVG(x) AS estimate, s.big * s.big * (1 - s.n / s.big) * var_samp(x) / s.n AS v
          FROM every e JOIN sizes s ON e.g IS NOT DISTINCT FROM s.g WHERE s.n >= 2 GROUP BY e.month, s.g, s.big, s.n)
SELECT month, round(SUM(reported), {PLACES}) AS reported, round(SUM(estimate), {PLACES}) AS estimate,
       round(SUM(estimate) - 1.96 * sqrt(SUM(v)), {PLACES}) AS lower, round(SUM(estimate) + 1.96 * sqrt(SUM(v)), {PLACES}) AS upper
FROM parts GROUP BY month
"""
