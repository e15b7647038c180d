"""Cycle duration forecast: program, machine, operator and time of day to minutes.

The model is a hierarchy of shrunken means in log space, fitted with group-bys:

    base  = fleet mean, refined by program, then by (program, machine)
    final = base + operator effect + start-hour effect (means of the residuals)

Each level's mean is pulled toward its parent by n / (n + prior), so rare programs,
machines or operators fall back smoothly. Fitting is a handful of aggregations and
joins on small model tables (one row per program, program-machine pair, operator
or hour); scoring joins those tables back to the cycles, so nothing passes through
the driver but the fleet mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolpath.functions.joins import join_dimension

FEATURES = ("g_code", "machine", "user_name", "start_hour")


def cycle_features(cycles: DataFrame) -> DataFrame:
    """Named cycles with their features and log-duration target."""
    c = cycles.filter(F.col("g_code").isNotNull())
    return c.withColumns(
        {
            "start_hour": F.hour("start_time"),
            "y": F.log1p(F.col("duration_min")),
        }
    )


@dataclass
class CycleModel:
    mean: float
    program: DataFrame
    program_machine: DataFrame
    operator: DataFrame
    hour: DataFrame
    prior: float


def _shrunk(df: DataFrame, keys: list[str], parent: str, prior: float, name: str) -> DataFrame:
    g = df.groupBy(*keys).agg(F.sum("y").alias("_s"), F.count(F.lit(1)).alias("_n"), F.max(parent).alias("_p"))
    if prior == float("inf"):
        return g.select(*keys, F.col("_p").alias(name))
    return g.select(*keys, ((F.col("_s") + F.lit(prior) * F.col("_p")) / (F.col("_n") + F.lit(prior))).alias(name))


def fit(train: DataFrame, prior: float = 5.0) -> CycleModel:
    """Fits the shrunken-mean hierarchy on named cycles with features."""
    mean = train.agg(F.avg("y")).first()[0]
    if mean is None:
        raise ValueError("no cycles to fit")
    t = train.withColumn("_fleet", F.lit(mean))
    program = _shrunk(t, ["g_code"], "_fleet", prior, "m_program").checkpoint(eager=True)
    t = join_dimension(t, program, ["g_code"], "left")
    pm = _shrunk(t, ["g_code", "machine"], "m_program", prior, "m_pm").checkpoint(eager=True)
    t = join_dimension(t, pm, ["g_code", "machine"], "left").withColumn("_r", F.col("y") - F.col("m_pm"))
    zero = F.lit(0.0)
    op = _shrunk(t.withColumn("_z", zero).withColumn("y", F.col("_r")), ["user_name"], "_z", prior, "e_operator")
    op = op.checkpoint(eager=True)
    t = join_dimension(t, op, ["user_name"], "left").withColumn(
        "_r2", F.col("_r") - F.coalesce("e_operator", zero)
    )
    hr = _shrunk(t.withColumn("_z", zero).withColumn("y", F.col("_r2")), ["start_hour"], "_z", prior, "e_hour")
    return CycleModel(mean, program, pm, op, hr.checkpoint(eager=True), prior)


def predict(model: CycleModel, cycles: DataFrame) -> DataFrame:
    """Adds ``predicted_min`` (and the fleet-mean ``baseline_min``) to named cycles."""
    c = join_dimension(cycles, model.program, ["g_code"], "left")
    c = join_dimension(c, model.program_machine, ["g_code", "machine"], "left")
    c = join_dimension(c, model.operator, ["user_name"], "left")
    c = join_dimension(c, model.hour, ["start_hour"], "left")
    fleet = F.lit(model.mean)
    base = F.coalesce(F.col("m_pm"), F.col("m_program"), fleet)
    log_pred = base + F.coalesce("e_operator", F.lit(0.0)) + F.coalesce("e_hour", F.lit(0.0))
    return c.withColumns(
        {"predicted_min": F.greatest(F.expm1(log_pred), F.lit(0.0)), "baseline_min": F.expm1(fleet)}
    ).drop("m_program", "m_pm", "e_operator", "e_hour")


def holdout_split(features: DataFrame, share: float = 0.2):
    """Later days are held out: the last ``share`` of the calendar days with cycles."""
    days = sorted(r[0] for r in features.select("report_date").distinct().collect())
    if len(days) < 2:
        return features, features.limit(0)
    cut = days[max(1, int(len(days) * (1 - share)))]
    return features.filter(F.col("report_date") < F.lit(cut)), features.filter(F.col("report_date") >= F.lit(cut))


# Shrinkage strengths tried by validation; infinity keeps only the fleet mean.
PRIORS = (2.0, 5.0, 20.0, 50.0, 200.0, float("inf"))


def mean_abs_error(model: CycleModel, cycles: DataFrame) -> float:
    p = predict(model, cycles)
    return p.agg(F.avg(F.abs(F.col("predicted_min") - F.col("duration_min")))).first()[0]


def fit_selected(train: DataFrame, priors=PRIORS, share: float = 0.2) -> CycleModel:
    """Chooses the shrinkage by validation on the training period's later days, then refits."""
    early, late = holdout_split(train, share)
    best, best_err = None, None
    if late.limit(1).count() and early.limit(1).count():
        for prior in priors:
            err = mean_abs_error(fit(early, prior), late)
            if err is not None and (best_err is None or err < best_err):
                best, best_err = prior, err
    return fit(train, float("inf") if best is None else best)


def forecast_holdout(cycles: DataFrame, share: float = 0.2, prior: float | None = None) -> DataFrame:
    """Fits on earlier days and predicts every cycle of the held-out later days.

    Without ``prior`` the shrinkage is chosen by validation inside the training days.
    """
    feats = cycle_features(cycles).checkpoint(eager=True)
    train, test = holdout_split(feats, share)
    model = fit_selected(train) if prior is None else fit(train, prior)
    p = predict(model, test)
    return p.select(
        "machine", "report_date", "cycle_id", "g_code", "user_name", "start_hour",
        F.col("duration_min").alias("actual_min"), "predicted_min", "baseline_min",
    )
