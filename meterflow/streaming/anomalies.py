"""Anomaly flags for readings as they arrive, each judged once against its meter's earlier arrivals.

The state of a meter is small and split by month: the loads seen per hour of
day, and which hours arrived and looked suspicious. A micro-batch reads and
writes each month that its readings touch once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from meterflow.operators.anomalies import MAD_SCALE, SPIKE_RESID, SPIKE_Z, SUSTAINED_RESID, SUSTAINED_Z
from meterflow.session import ship_package

#: Earlier loads of the same hour of day and month that a judgement needs.
MIN_HISTORY = 7
JUDGED = "source_id long, time timestamp, value double, expected double, z double, suspicious boolean, is_anomaly boolean"
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def deviations(loads: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected load and robust z of each load but the first ``known``, against all loads before it; NaN with too few."""
    n = np.arange(known, len(loads))
    row = np.arange(len(n))
    unclear = (n < MIN_HISTORY) | (np.isnan(loads).cumsum()[n - 1] > 0)

    def median(values):
        # What is not yet known sorts to the end.
        values = np.sort(np.where(np.arange(len(loads)) < n[:, None], values, np.inf), axis=1)
        return (values[row, np.maximum(n - 1, 0) // 2] + values[row, n // 2]) / 2

    with np.errstate(invalid="ignore", divide="ignore"):
        expected = np.where(unclear, np.nan, median(loads))
        mad = median(np.abs(loads - expected[:, None]))
        z = np.where(mad == 0, 0.0, (loads[known:] - expected) / (MAD_SCALE * mad))
    return expected, np.where(unclear, np.nan, z)


class ArrivalJudge(StatefulProcessor):
    """Judges one meter's readings in the order of their arrival."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        # A month's loads, hour after hour of the day, each in the order of arrival.
        self.history = handle.getMapState("history", "month int", "sizes array<int>, loads array<double>")
        # Hours since 1970 by calendar month.
        self.hours = handle.getMapState("hours", "month int", "arrived array<int>, suspicious array<int>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values(["received_at", "seq_no"])
        batch["at"] = batch["time"].to_numpy().astype("datetime64[h]").astype(np.int64)
        batch = batch.drop_duplicates("at")
        calendar = batch["at"].to_numpy().astype("datetime64[h]").astype("datetime64[M]").astype(np.int64)
        # The hour before a month's first one counts too.
        seen = {m: tuple(map(list, self.hours.getValue((m,)))) if self.hours.containsKey((m,)) else ([], [])
                for m in {int(m) - back for m in np.unique(calendar) for back in (0, 1)}}
        new = ~np.isin(batch["at"], [at for arrived, _ in seen.values() for at in arrived])
        batch, calendar = batch[new], calendar[new]
        at, value = batch["at"].to_numpy(), batch["active_power_kwh"].to_numpy(float)
        expected, z = np.full(len(at), np.nan), np.full(len(at), np.nan)
        for month in np.unique(calendar % 12).tolist():
            sizes, loads = self.history.getValue((month + 1,)) if self.history.containsKey((month + 1,)) else ([0] * 24, [])
            past = np.split(np.array(loads, float), np.cumsum(sizes)[:-1])
            for hour in range(24):
                here = np.flatnonzero((calendar % 12 == month) & (at % 24 == hour))
                if len(here):
                    known = len(past[hour])
                    past[hour] = np.append(past[hour], value[here])
                    expected[here], z[here] = deviations(past[hour], known)
            self.history.updateValue((month + 1,), ([len(p) for p in past], np.concatenate(past).tolist()))
        resid = np.abs(value - expected)
        suspicious = (np.abs(z) > SUSTAINED_Z) & (resid > SUSTAINED_RESID)
        anomaly = (np.abs(z) > SPIKE_Z) & (resid > SPIKE_RESID)
        marked = {hour for _, found in seen.values() for hour in found}
        for i in np.flatnonzero(suspicious).tolist():
            # Only an hour that arrived earlier can confirm this one.
            anomaly[i] |= int(at[i]) - 1 in marked
            marked.add(int(at[i]))
        for month in np.unique(calendar).tolist():
            here = calendar == month
            arrived, found = seen[month]
            self.hours.updateValue((month,), (arrived + at[here].tolist(), found + at[here & suspicious].tolist()))
        yield pd.DataFrame({
            "source_id": key[0], "time": batch["time"].to_numpy(), "value": value, "expected": expected,
            "z": [round(x, 3) for x in z.tolist()], "suspicious": suspicious, "is_anomaly": anomaly}).astype({"z": "float64"})

    def close(self) -> None:
        pass


def judge_arrivals(readings: DataFrame, path: str, checkpoint: str) -> None:
    """Judge the streamed ``readings`` that have not been judged and append them to the table at ``path``.

    ``readings`` needs ``source_id``, ``time`` (on the hour), ``active_power_kwh``,
    ``received_at`` and ``seq_no``. The table and the state in ``checkpoint``
    advance together, so a run after a stop judges no reading twice.
    """
    spark = readings.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_STORE)
    judged = readings.filter(F.col("active_power_kwh").isNotNull()).select(
        "source_id", "time", "active_power_kwh", "received_at", "seq_no").groupBy("source_id").transformWithStateInPandas(
        ArrivalJudge(), JUDGED, "append", "none")
    query = judged.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
