"""Energy balance jobs: what sites pay, what the turbines covered and what they lost, where sensors spike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import cleaning as cl
from meterflow.operators.rollups import day_of, month_of
from meterflow.plans import inputs


def tariff_code(code: Column) -> Column:
    """A tariff code as typed, without case and surrounding spaces; NULL where nothing is left."""
    return F.nullif(F.upper(F.trim(code)), F.lit(""))


def price_periods(rates: DataFrame) -> DataFrame:
    """(tariff, valid_from, valid_to, price_kwh): each price holds until the tariff's next; late corrections win."""
    latest = rates.groupBy(tariff_code(F.col("tariff")).alias("tariff"), "valid_from").agg(
        F.max_by("price_kwh", "rate_id").alias("price_kwh"))
    following = F.lead("valid_from").over(Window.partitionBy("tariff").orderBy("valid_from"))
    return latest.withColumn("valid_to", following)


def costs(clean: DataFrame, points: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly energy, coincident peak and cost for each site and each tariff.

    The peak is the highest hour of all meters together. Hours without a valid
    price count as unpriced energy, and meters without a tariff in their site only.
    """
    installed = points.select("source_id", "site_id", tariff_code(F.col("tariff")).alias("tariff"))
    load, price = clean.select("source_id", "time", "active_power_kwh").join(installed, "source_id"), price_periods(rates)
    valid = ((load.tariff == price.tariff) & (load.time >= price.valid_from)
             & (price.valid_to.isNull() | (load.time < price.valid_to)))
    members = F.array(F.struct(F.lit("site").alias("level"), F.col("site_id").cast("string").alias("member")),
                      F.struct(F.lit("tariff").alias("level"), load.tariff.alias("member")))
    rows = inputs.reused(load.join(price, valid, "left").select(
        "source_id", "time", F.col("active_power_kwh").alias("kwh"), "price_kwh", F.inline(members)).filter("member is not null"))
    keys = [month_of(F.col("time")).alias("month"), "level", "member"]
    hours = rows.groupBy("level", "member", "time").agg(
        F.sum("kwh").alias("kwh"), F.sum(F.col("kwh") * F.col("price_kwh")).alias("cost"),
        F.sum(F.when(F.col("price_kwh").isNull(), F.col("kwh"))).alias("unpriced"))
    months = hours.groupBy(*keys).agg(
        F.sum("kwh").alias("total_kwh"), F.max("kwh").alias("peak_kw"), F.sum("cost").alias("cost"),
        F.coalesce(F.sum("unpriced"), F.lit(0.0)).alias("unpriced_kwh"))
    meters = rows.groupBy(*keys).agg(F.countDistinct("source_id").alias("meters"))
    return months.join(meters, ["month", "level", "member"]).select(
        "month", "level", "member", "meters", "total_kwh", "peak_kw", "cost", "unpriced_kwh")


def coverage(load: DataFrame, generation: DataFrame) -> DataFrame:
    """Per day, the consumption that turbines covered within the same hour, and what they had to spare."""
    both = load.select("time", F.col("active_power_kwh").alias("load"), F.lit(0.0).alias("made")).unionByName(
        generation.select("time", F.lit(0.0).alias("load"), F.col("power_kw").alias("made")))
    hours = both.groupBy("time").agg(F.sum("load").alias("load"), F.sum("made").alias("made"))
    covered = F.when(F.col("made") < 0, 0.0).otherwise(F.least("load", "made"))
    days = hours.groupBy(day_of(F.col("time")).alias("day")).agg(
        F.sum("load").alias("load_kwh"), F.sum("made").alias("generation_kwh"), F.sum(covered).alias("covered_kwh"),
        F.sum(F.greatest(F.col("made") - F.col("load"), F.lit(0.0))).alias("surplus_kwh"))
    return days.withColumn("coverage_pct", F.when(F.col("load_kwh") != 0, 100 * F.col("covered_kwh") / F.col("load_kwh")))


def shortfall(generation: DataFrame) -> DataFrame:
    """Per turbine and month, output against what the wind allowed; good hours do not make up for bad ones."""
    could, did = F.col("theoretical_power_kw"), F.col("power_kw")
    return generation.filter(could.isNotNull()).groupBy("source_id", month_of(F.col("time")).alias("month")).agg(
        F.count(could).alias("hours"), F.sum(could).alias("expected_kwh"), F.sum(did).alias("actual_kwh"),
        F.sum(F.greatest(could - did, F.lit(0.0))).alias("shortfall_kwh"),
        F.when(F.sum(could) != 0, 100 * F.sum(did) / F.sum(could)).alias("performance_pct"),
        F.count_if((could > 0) & (did <= 0)).alias("stopped_hours"))


def spikes_by_hour(readings: DataFrame) -> DataFrame:
    """Per meter and hour of day, spikes removed from first-arrived readings; all 24 hours of each meter."""
    marked = cl.despike_mad(readings.select("source_id", "time", "active_power_kwh", F.col("active_power_kwh").alias("read")),
                            "source_id", "active_power_kwh")
    # One more row per meter and hour, without a reading, so that no hour is missing.
    hours = readings.select("source_id").distinct().select(
        "source_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), F.lit(None).cast("double").alias("read"),
        F.lit(False).alias("is_spike"))
    counted = marked.select("source_id", F.hour("time").alias("hour"), "read", "is_spike").unionByName(hours)
    return counted.groupBy("source_id", "hour").agg(
        F.count("read").alias("readings"), F.count_if("is_spike").alias("spikes_removed"),
        F.when(F.count("read") > 0, F.count_if("is_spike") / F.count("read")).alias("spike_share"),
        F.avg(F.when(F.col("is_spike"), F.col("read"))).alias("mean_spike_kw"))


def site_tariff_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly energy, coincident peak and energy cost per site and per tariff."""
    return costs(inputs.cleaned(spark, tables_dir, "consumption"), inputs.raw(spark, tables_dir, "supply_points"),
                 inputs.raw(spark, tables_dir, "tariff_rates"))


def renewable_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of consumption that the turbines covered, matched hour by hour."""
    return coverage(inputs.cleaned(spark, tables_dir, "consumption"), inputs.cleaned(spark, tables_dir, "generation"))


def turbine_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly energy per turbine against what the measured wind allowed."""
    return shortfall(inputs.cleaned(spark, tables_dir, "generation"))


def despike_report_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spikes per meter and hour of day: faults fall at any hour, real peaks recur."""
    return spikes_by_hour(inputs.deduped(spark, tables_dir, "consumption"))
