"""Level summaries: mean, SD, min, max, N and the derived validation metrics.

One hash aggregate per grouping: partial aggregates are combined map-side,
so only one small row per group and partition crosses the shuffle, however
skewed the study or compound.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assay_spark.functions import formatting
from assay_spark.functions.text import finite_or_null
from assay_spark.functions.metrics import (
    bias,
    expanded_uncertainty,
    raw_expanded_uncertainty,
    raw_ratio_pct,
    recovery_pct,
    relative_uncertainty_pct,
    rsd_pct,
    was_guarded,
)

KEYS = ["study_id", "compound", "level"]
STATS = ["mean", "sd", "min", "max", "n"]
METRICS = ["rsd_pct", "recovery_pct", "uexp", "uexp_pct"]
SUMMARY_COLUMNS = [*STATS, *METRICS]
GROUP_BY_CHOICES = (None, "none", "analyst", "sample_type")


def summary_stats(valid: DataFrame, extra_keys: Iterable[str] = (), keep_position: bool = False) -> DataFrame:
    """Mean, sample SD (null when n = 1), min, max and count per group.

    Groups are (study_id, compound, level) plus ``extra_keys``; rows whose
    extra key is null are dropped.  Studies never pool.
    """
    extra = list(extra_keys)
    df = valid
    for k in extra:
        df = df.where(F.col(k).isNotNull())
    return df.groupBy(*KEYS, *extra).agg(*_statistics(keep_position))


def _statistics(keep_position: bool = False) -> list[Column]:
    aggs = [
        F.avg("measurement").alias("mean"),
        F.stddev_samp("measurement").alias("sd"),
        F.min("measurement").alias("min"),
        F.max("measurement").alias("max"),
        F.count("measurement").alias("n"),
    ]
    if keep_position:
        aggs.append(F.min("compound_pos").alias("compound_pos"))
    return aggs


def with_metrics(stats: DataFrame) -> DataFrame:
    """Add %RSD, mean recovery, expanded uncertainty and its percentage of the level."""
    return (
        stats.withColumn("rsd_pct", rsd_pct("sd", "mean"))
        .withColumn("recovery_pct", recovery_pct("mean", "level"))
        .withColumn("uexp", expanded_uncertainty("sd", "mean", "level"))
        .withColumn("uexp_pct", relative_uncertainty_pct("uexp", "level"))
        .withColumn("sd", finite_or_null("sd"))  # its squares can overflow
        .withColumn("mean", finite_or_null("mean"))  # and so can the sum
    )


def level_summary(valid: DataFrame, extra_keys: Iterable[str] = ()) -> DataFrame:
    """The full summary table: keys, statistics and metrics, in report column order."""
    extra = list(extra_keys)
    return with_metrics(summary_stats(valid, extra)).select(*KEYS, *extra, *SUMMARY_COLUMNS)


def merged_summary(partial: DataFrame) -> DataFrame:
    """The level summary from statistics of parts of each group, as :func:`summary_stats` gives them.

    Squares are merged about the parts' means, so no precision is lost however large the
    means are.  A group's parts meet in one row; they are few, as each stands for many results.
    """
    squares = F.coalesce(F.col("sd") * F.col("sd") * (F.col("n") - 1), F.lit(0.0)).alias("squares")
    parts = F.array_sort(F.collect_list(F.struct("mean", squares, F.col("n").cast("double").alias("n"))))

    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(
            (a["mean"] + apart * b["n"] / n).alias("mean"),
            (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"), n.alias("n"))

    grouped = partial.groupBy(*KEYS).agg(parts.alias("parts"), F.min("min").alias("min"), F.max("max").alias("max"), F.sum("n").alias("n"))
    whole = grouped.withColumn("whole", F.reduce(F.slice("parts", 2, F.size("parts")), F.get("parts", F.lit(0)), add))
    sd = F.when(F.col("n") > 1, F.sqrt(F.col("whole.squares") / (F.col("n") - 1)))
    stats = whole.select(*KEYS, F.col("whole.mean").alias("mean"), sd.alias("sd"), "min", "max", "n")
    return with_metrics(stats).select(*KEYS, *SUMMARY_COLUMNS)


def extra_key(group_by: str | None) -> list[str]:
    """Translate a ``group_by`` choice (none, analyst, sample_type) to extra keys."""
    if group_by not in GROUP_BY_CHOICES:
        raise ValueError(f"group_by must be one of none, analyst, sample_type; got {group_by!r}")
    return [] if group_by in (None, "none") else [group_by]


def grouped_summary(valid: DataFrame, group_by: str | None = None) -> DataFrame:
    """Summary with an optional extra key, exposed as ``group_value`` (null for none)."""
    extra = extra_key(group_by)
    s = level_summary(valid, extra)
    gv = F.col(extra[0]) if extra else F.lit(None).cast("string")
    return s.select(*KEYS, gv.alias("group_value"), *SUMMARY_COLUMNS)


def metric_columns(summary: DataFrame, *names: str) -> DataFrame:
    return summary.select(*KEYS, *names)


def expanded_uncertainty_table(stats: DataFrame) -> DataFrame:
    return stats.select(*KEYS, bias("mean", "level").alias("bias"), expanded_uncertainty().alias("uexp"))


def guarded_ratios(stats: DataFrame) -> DataFrame:
    """The three summary ratios with a count of those nulled by the finiteness guard."""
    s = stats.withColumn("uexp", raw_expanded_uncertainty())
    pairs = {"rsd_pct": ("sd", "mean"), "recovery_pct": ("mean", "level"), "uexp_pct": ("uexp", "level")}
    n_guarded = None
    for a, b in pairs.values():
        term = was_guarded(a, b).cast("int")
        n_guarded = term if n_guarded is None else n_guarded + term
    return s.select(
        *KEYS,
        *[
            F.when(~was_guarded(a, b), raw_ratio_pct(a, b)).alias(name)
            for name, (a, b) in pairs.items()
        ],
        n_guarded.cast("int").alias("n_guarded"),
    )


def ordered_summary(valid: DataFrame) -> DataFrame:
    """Report order within each study: compound position, then level ascending.

    A compound's position is its smallest ``compound_pos`` among valid rows;
    ties fall back to the trimmed name in code-point order.  The window is
    partitioned by study and holds one row per compound and level, so its
    size is bounded by the study layout, not by the number of measurements.
    """
    stats = with_metrics(summary_stats(valid, keep_position=True))
    by_compound = Window.partitionBy("study_id", "compound")
    ranked = stats.withColumn("_cpos", F.min("compound_pos").over(by_compound))
    w = Window.partitionBy("study_id").orderBy("_cpos", "compound", "level")
    return ranked.select(
        "compound", "level", "study_id",
        F.row_number().over(w).cast("int").alias("position"),
        *SUMMARY_COLUMNS,
    )


def formatted_summary(summary: DataFrame) -> DataFrame:
    """Display text: three decimals for values, two decimals and '%' for percentages."""
    return summary.select(
        *KEYS,
        *[formatting.value_text(c).alias(c) for c in ("mean", "sd", "min", "max")],
        "n",
        formatting.percent_text("rsd_pct").alias("rsd_pct"),
        formatting.percent_text("recovery_pct").alias("recovery_pct"),
        formatting.value_text("uexp").alias("uexp"),
        formatting.percent_text("uexp_pct").alias("uexp_pct"),
    )


def uncertainty_report(summary_with_group: DataFrame) -> DataFrame:
    """Keys (extra key kept as ``group_value``), Uexp and %Uexp."""
    return summary_with_group.select(*KEYS, "group_value", "uexp", "uexp_pct")


def summaries_at_once(valid: DataFrame, extra_keys: Iterable[str]) -> DataFrame:
    """The level summary, and that split by each of ``extra_keys``, from one pass over the results.

    ``group_by`` names the extra key of a row (``none`` without one), ``group_value`` its value.
    Rows whose extra key is null are dropped, as in :func:`level_summary`.
    """
    extra = list(extra_keys)
    grouped = valid.groupingSets([KEYS, *([*KEYS, k] for k in extra)], *KEYS, *extra).agg(
        *_statistics(), *(F.grouping(k).alias(f"without_{k}") for k in extra))
    chosen = lambda value: F.coalesce(*(F.when(F.col(f"without_{k}") == 0, value(k)) for k in extra))
    named = grouped.withColumn("group_by", F.coalesce(chosen(F.lit), F.lit("none"))).withColumn("group_value", chosen(F.col))
    kept = named.where("group_by = 'none' OR group_value IS NOT NULL")
    return with_metrics(kept).select(*KEYS, "group_by", "group_value", *SUMMARY_COLUMNS)


def analyst_precision(valid: DataFrame) -> DataFrame:
    """Each analyst's %RSD beside that of all analysts, and whether it is larger in size.

    Both come from one pass over the results.  Differences within a billionth of the
    larger, or a millionth, are rounding.
    """
    both = summaries_at_once(valid, ["analyst"])
    group = Window.partitionBy(*KEYS)
    pooled = lambda name: F.max(F.when(F.col("group_by") == "none", F.col(name))).over(group).alias(f"pooled_{name}")
    own, all_ = F.abs("analyst_rsd_pct"), F.abs("pooled_rsd_pct")
    rows = both.select(*KEYS, "group_by", F.col("group_value").alias("analyst"), "n", F.col("rsd_pct").alias("analyst_rsd_pct"), pooled("n"), pooled("rsd_pct"))
    return rows.where("group_by = 'analyst'").drop("group_by").withColumn("less_precise", (own - all_ >= 1e-6) & (own - all_ >= 1e-9 * own))


def level_linearity(summary: DataFrame) -> DataFrame:
    """The least-squares line of mean measurement on level, per study and compound.

    Every level is one point.  One level has no line, and equal means have no correlation.
    """
    sums = summary.groupBy("study_id", "compound").agg(
        F.count(F.lit(1)).alias("n_levels"), F.avg("level").alias("x"), F.avg("mean").alias("y"),
        F.regr_sxx("mean", "level").alias("sxx"), F.regr_syy("mean", "level").alias("syy"), F.regr_sxy("mean", "level").alias("sxy"))
    slope = F.when(F.col("n_levels") > 1, F.try_divide("sxy", "sxx"))
    correlated = F.try_divide(F.col("sxy") * slope, F.col("syy"))
    return sums.select(
        "study_id", "compound", "n_levels", finite_or_null(slope).alias("slope"),
        finite_or_null(F.col("y") - slope * F.col("x")).alias("intercept"), finite_or_null(correlated).alias("r_squared"))
