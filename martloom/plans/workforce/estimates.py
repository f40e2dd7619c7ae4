"""Approximate aggregates and statistical models for workforce data."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    log,
    log2,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    upper,
    when,
    xxhash64,
    year,
)

from martloom.operators.effects import with_least_squares_fit
from martloom.operators.history import current_rows
from martloom.operators.lookup import lookup_dimension
from martloom.plans.workforce.models import Workforce
from martloom.plans.workforce.staging import JOB_EVENTS
from martloom.sources.scratch import materialize_to_parquet, reliable_checkpoint

_QUANTILE_ACCURACY = 2_000
"""Accuracy for ``percentile_approx``. The relative rank error is at most 1 / accuracy."""

_SKETCH_BITS = 14
"""HyperLogLog precision. 2 ** 14 registers give a standard error of about 0.8%."""

_PRIOR_PERSON_YEARS = 10
_PRIOR_LEAVERS = 20


def estimate_salary_percentiles(hr: Workforce) -> DataFrame:
    """Estimate the 10th, 50th and 90th salary percentiles of active employees per job family and currency."""
    percentiles = percentile_approx(
        "salary_amount", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY
    )
    return (
        hr.active_staff(
            "current_job_family", "current_currency_code", "current_salary_amount"
        )
        .where("salary_amount is not null")
        .groupBy("job_family", "currency_code")
        .agg(
            count("*").alias("employee_count"),
            percentiles[0].alias("salary_p10"),
            percentiles[1].alias("salary_p50"),
            percentiles[2].alias("salary_p90"),
        )
    )


def estimate_distinct_employees(hr: Workforce) -> DataFrame:
    """Estimate the number of distinct employees with job events per location and year, with all subtotals.

    Each row is added to one HyperLogLog sketch. Subtotals union the sketches to avoid double counting.
    """
    events_df = hr.raw(JOB_EVENTS).where(
        "employee_id is not null and effective_date is not null"
    )
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("employee_id"), _SKETCH_BITS)
    sketches_df = events_df.groupBy(
        upper("location_code").alias("location_code"),
        year("effective_date").cast("long").alias("event_year"),
    ).agg(count("*").alias("rows"), sketch.alias("people"))
    cube_df = sketches_df.cube("location_code", "event_year").agg(
        expr(
            "array('location_year', 'location', 'year', 'all')[int(grouping_id())] as grain"
        ),
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("people")).alias("distinct_employees"),
    )
    return cube_df.select(
        "grain", "location_code", "event_year", "row_count", "distinct_employees"
    )


def compute_salary_benchmarks(hr: Workforce) -> DataFrame:
    """Compare each active employee's salary with a log-linear fit on job family, level and currency."""
    salaries_df = hr.active_staff(
        "employee_id",
        "current_job_family",
        "current_job_level",
        "current_currency_code",
        "current_salary_amount",
    ).where("salary_amount > 0")
    factors = ["job_family", "job_level", "currency_code"]
    fitted_df = with_least_squares_fit(
        reliable_checkpoint(salaries_df),
        factors,
        log("salary_amount"),
        "fit",
        ["employee_id"],
    )
    return fitted_df.withColumns(
        {"benchmark_salary": exp("fit"), "pay_ratio": col("salary_amount") / exp("fit")}
    ).drop("fit")


def _risk_group(as_of: Column) -> Column:
    """Return a struct of employment type and tenure band (0, 1-2, 3-6 or 7+ years) at ``as_of``."""
    tenure_years = greatest(datediff(as_of, "hire_date"), lit(0)) / 365.25
    tenure_band = when(isnull("hire_date"), -1).otherwise(
        least(floor(log2(tenure_years + 1)), lit(3))
    )
    return struct("employment_type", tenure_band.cast("int").alias("band")).alias(
        "risk_group"
    )


def _compute_year_weights(yearly_counts_df: DataFrame) -> DataFrame:
    """Weight each year by its attrition rate relative to the leaver-weighted mean rate.

    This down-weights years with few recorded terminations, in which retention carries little signal.
    """
    yearly_rates_df = yearly_counts_df.groupBy("years_ago").agg(
        F.sum("gone").alias("leavers"),
        expr("cast(try_divide(sum(gone), sum(exposed)) as decimal(13, 12)) as rate"),
    )
    mean_rate = yearly_rates_df.agg(
        expr("try_divide(sum(leavers * rate), sum(leavers))")
    ).scalar()
    weight = coalesce(try_divide("rate", mean_rate), lit(1)).cast("decimal(15, 6)")
    return yearly_rates_df.select("years_ago", weight.alias("weight"))


def _estimate_attrition_rates(employees_df: DataFrame, cutoff: date) -> DataFrame:
    """Estimate the annual attrition probability for every past or current risk group in ``employees_df``.

    Each year since the first recorded termination contributes one sample per employee at its start,
    labelled by whether they left during that year. Sparse employment types are shrunk towards the overall
    rate, and sparse tenure bands towards their type's rate. Only exact numeric types are summed, so the
    result is deterministic.
    """
    first_termination_date = (
        employees_df.agg(F.min("termination_date")).first()[0] or cutoff
    )
    lookback_years = greatest(
        cutoff.year + 1 - year(greatest("hire_date", lit(first_termination_date))),
        lit(0),
    )
    period_start = add_months(lit(cutoff), -12 * col("years_ago"))
    termination_date = col("termination_date")
    at_risk = (col("years_ago") > 0) & coalesce(
        col("hire_date") < period_start, lit(True)
    )
    at_risk &= termination_date.isNull() | (termination_date >= period_start)
    left_in_period = at_risk & (termination_date < add_months(period_start, 12))
    yearly_counts_df = materialize_to_parquet(
        employees_df.withColumn("years_ago", explode(sequence(lit(0), lookback_years)))
        .groupBy(_risk_group(period_start), "years_ago")
        .agg(count_if(at_risk).alias("exposed"), count_if(left_in_period).alias("gone"))
    )
    group_totals_df = materialize_to_parquet(
        yearly_counts_df.join(_compute_year_weights(yearly_counts_df), "years_ago")
        .groupBy("risk_group")
        .agg(
            expr("double(sum(exposed * weight)) as exposed"),
            F.sum("gone").alias("gone"),
        )
    )
    overall_rate = group_totals_df.agg(
        (F.sum("gone") + 1) / (F.sum("exposed") + 2)
    ).scalar()
    type_window = Window.partitionBy("risk_group.employment_type")
    type_rate = (
        F.sum("gone").over(type_window) + _PRIOR_PERSON_YEARS * overall_rate
    ) / (F.sum("exposed").over(type_window) + _PRIOR_PERSON_YEARS)
    band_effect = (col("gone") + _PRIOR_LEAVERS) / (
        col("exposed") * col("type_rate") + _PRIOR_LEAVERS
    )
    probability = least(col("type_rate") * band_effect, lit(1.0))
    return group_totals_df.withColumn("type_rate", type_rate).select(
        "risk_group", probability.alias("leave_probability")
    )


def score_attrition_risk(hr: Workforce, cutoff: date) -> DataFrame:
    """Score one-year attrition risk for employees active at ``cutoff`` and join the actual outcome.

    Scores use only rows loaded before the cutoff. Employment type and tenure are the only features.
    """
    read_raw = hr.raw
    hr_at_cutoff = Workforce(
        hr.spark, lambda table: read_raw(table).where("load_ts is not null")
    ).known_before(cutoff)
    employees_df = reliable_checkpoint(
        current_rows(hr_at_cutoff.employees_history_gapless)
        .where("employee_id is not null")
        .select(
            "employee_id",
            "employment_type",
            "hire_date",
            "termination_date",
            "is_active",
        )
    )
    active_df = employees_df.where("is_active").select(
        "employee_id", _risk_group(lit(cutoff))
    )
    scored_df = lookup_dimension(
        active_df,
        _estimate_attrition_rates(employees_df, cutoff),
        "risk_group",
        row_id=["employee_id"],
    )
    termination_date = col("termination_date")
    left_in_year = coalesce(
        (termination_date >= cutoff) & (termination_date < add_months(lit(cutoff), 12)),
        lit(False),
    )
    outcomes_df = current_rows(hr.employees_history_gapless).select(
        "employee_id", left_in_year.alias("left_in_year")
    )
    return scored_df.join(outcomes_df, "employee_id").select(
        "employee_id", "leave_probability", "left_in_year"
    )
