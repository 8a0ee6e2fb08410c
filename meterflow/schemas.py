"""Declared schemas of the raw input tables and of the stored outputs."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONSUMPTION_MEASURES = (
    "active_power_kwh", "reactive_power_kvarh", "voltage_v", "intensity_a",
    "sub_kitchen_kwh", "sub_laundry_kwh", "sub_climate_kwh",
)
SUBMETERS = ("sub_kitchen_kwh", "sub_laundry_kwh", "sub_climate_kwh")
GENERATION_MEASURES = ("power_kw", "theoretical_power_kw", "wind_speed_ms", "wind_dir_deg")
WEATHER_MEASURES = ("tavg_c", "tmax_c", "tmin_c", "wind_speed_ms", "precip_mm")

METER_READINGS = _schema(
    ("source_id", _L), ("seq_no", _L), ("time", _TS),
    *[(c, _D) for c in CONSUMPTION_MEASURES],
    ("received_at", _TS),
)
TURBINE_SCADA = _schema(
    ("source_id", _L), ("seq_no", _L), ("time", _TS),
    *[(c, _D) for c in GENERATION_MEASURES],
    ("received_at", _TS),
)
WEATHER_OBS = _schema(
    ("obs_id", _L), ("station_id", _L), ("obs_time", _S),
    *[(c, _D) for c in WEATHER_MEASURES],
    ("sky_cond", _S), ("source_station", _S),
)
METER_SOURCES = _schema(
    ("source_id", _L), ("name", _S), ("domain", _S), ("provider", _S),
    ("license", _S), ("native_resolution", _S),
)
STATIONS = _schema(
    ("station_id", _L), ("name", _S), ("lat", _D), ("lon", _D),
    ("country", _S), ("role", _S),
)
INGEST_MARKS = _schema(("source", _S), ("last_loaded_ts", _TS), ("updated_at", _TS))
SUPPLY_POINTS = _schema(("source_id", _L), ("site_id", _L), ("tariff", _S))
TARIFF_RATES = _schema(("rate_id", _L), ("tariff", _S), ("valid_from", _TS), ("price_kwh", _D))

RAW_TABLES = {
    "meter_readings": METER_READINGS,
    "turbine_scada": TURBINE_SCADA,
    "weather_obs": WEATHER_OBS,
    "meter_sources": METER_SOURCES,
    "stations": STATIONS,
    "ingest_marks": INGEST_MARKS,
    "supply_points": SUPPLY_POINTS,
    "tariff_rates": TARIFF_RATES,
}

CLEAN_CONSUMPTION = _schema(
    ("source_id", _L), ("time", _TS), *[(c, _D) for c in CONSUMPTION_MEASURES],
    ("completeness", _D),
)
CLEAN_GENERATION = _schema(
    ("source_id", _L), ("time", _TS), *[(c, _D) for c in GENERATION_MEASURES],
    ("completeness", _D),
)
CLEAN_WEATHER = _schema(
    ("station_id", _L), ("time", _TS), *[(c, _D) for c in WEATHER_MEASURES],
    ("sky_cond", _S), ("source_station", _S), ("completeness", _D),
)
CLEANING_REPORT = _schema(
    ("dataset", _S), ("series_id", _L), ("raw_rows", _L), ("grid_rows", _L),
    ("spikes_removed", _L), ("gaps_imputed", _L), ("long_gaps_masked", _L),
    ("clean_rows", _L), ("mean_completeness", _D),
)
