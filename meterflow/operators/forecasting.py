"""Per-series forecasting: chronological split, scaling, seasonal-naive, ridge
and a small neural regressor, scored on the hold-out.

Models are fitted per series. Ridge needs only the series' centred cross
products, which Spark aggregates with partial aggregation, so a series of any
length costs one small row before the 12 x 12 solve. Statistics per series are
stored before they are joined: Spark then knows how small they are and does not
shuffle the rows for them. The neural regressor
trains inside ``applyInPandas`` on one series at a time: an hourly series over
a bounded reporting span is at most a few tens of thousands of rows.
"""

from __future__ import annotations

import json
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.features import FEATURES, TARGET
from meterflow.session import reused

HOLDOUT_DAYS = 60
RIDGE_ALPHA = 1.0
MAPE_FLOOR = 0.3
MODELS = (("Seasonal-naive", "seasonal_naive"), ("Ridge regression", "ridge"), ("MLP neural net", "mlp"))
SEED = 20260626


def supervised(features: DataFrame, key: str = "source_id") -> DataFrame:
    """Rows with all twelve features and the target present."""
    cols = [key, "time", *FEATURES, TARGET]
    return features.select(*cols).na.drop(subset=[*FEATURES, TARGET])


def chronological_split(rows: DataFrame, key: str = "source_id", days: int = HOLDOUT_DAYS) -> DataFrame:
    """Adds ``split_time`` (latest time minus ``days``) and ``split`` ('train' up to it, else 'test')."""
    last = rows.groupBy(key).agg(F.max("time").alias("_last"))
    out = rows.join(reused(last), key).withColumn(
        "split_time", F.col("_last") - F.expr(f"INTERVAL {days} DAYS")).drop("_last")
    return out.withColumn("split", F.when(F.col("time") <= F.col("split_time"), "train").otherwise("test"))


def train_moments(split: DataFrame, key: str = "source_id", cols=FEATURES) -> DataFrame:
    """Mean and population deviation of each feature over a series' train rows."""
    train = split.filter(F.col("split") == "train")
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd")]
    return train.groupBy(key).agg(*aggs)


def standard_scale(split: DataFrame, key: str = "source_id", cols=FEATURES) -> DataFrame:
    """(x - train mean) / train population sd; a zero sd is replaced by 1.

    Every row stays; a series without train rows has no moments, so its features are NULL.
    """
    m = reused(train_moments(split, key, cols))
    out = split.join(m, key, "left")
    scaled = {}
    for c in cols:
        sd = F.col(f"{c}__sd")
        scaled[c] = (F.col(c).cast("double") - F.col(f"{c}__mean")) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return out.withColumns(scaled).drop(*[f"{c}__{s}" for c in cols for s in ("mean", "sd")])


def ridge_fit(split: DataFrame, key: str = "source_id", alpha: float = RIDGE_ALPHA,
              features: tuple[str, ...] = FEATURES, target: str = TARGET) -> DataFrame:
    """Per series intercept and weights minimising SSE + alpha * |w|^2 on train rows.

    Two aggregation passes (means, then centred cross products) feed a 12 x 12
    solve per series in ``mapInPandas``; the intercept is not penalised.
    """
    train = split.filter(F.col("split") == "train").select(
        key, *[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("double"))
    means = reused(train.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.avg(target).alias("_my"),
                                          *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(features)]))
    c = train.join(means, key)
    dx = [F.col(f) - F.col(f"_m{i}") for i, f in enumerate(features)]
    dy = F.col(target) - F.col("_my")
    k = len(features)
    aggs = [F.sum(dx[i] * dx[j]).alias(f"_s{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(dx[i] * dy).alias(f"_t{i}") for i in range(k)]
    gram = c.groupBy(key).agg(*aggs).join(means, key)

    def solve(batches):
        for pdf in batches:
            rows = []
            for r in pdf.to_dict("records"):
                a = np.zeros((k, k))
                for i in range(k):
                    for j in range(i, k):
                        a[i, j] = a[j, i] = r[f"_s{i}_{j}"]
                t = np.array([r[f"_t{i}"] for i in range(k)])
                w = np.linalg.solve(a + alpha * np.eye(k), t)
                mx = np.array([r[f"_m{i}"] for i in range(k)])
                rows.append((r[key], float(r["_my"] - mx @ w), [float(v) for v in w], int(r["_n"])))
            yield pd.DataFrame(rows, columns=[key, "intercept", "weights", "train_rows"])

    schema = f"{key} long, intercept double, weights array<double>, train_rows long"
    return gram.mapInPandas(solve, schema)


def linear(features: tuple[str, ...]) -> Column:
    """intercept + weights . features, for rows with fitted coefficients."""
    return reduce(lambda total, f: total + F.col("weights")[f[0]] * F.col(f[1]).cast("double"), enumerate(features), F.col("intercept"))


def ridge_predict(split: DataFrame, coefs: DataFrame, key: str = "source_id") -> DataFrame:
    """b + w . x for every test row of a series with coefficients."""
    test = split.filter(F.col("split") == "test")
    return test.join(coefs, key).select(key, "time", F.col(TARGET).alias("actual"), linear(FEATURES).alias("prediction"))


class _MLP:
    """Feed-forward ReLU network trained with Adam on squared error (NumPy)."""

    def __init__(self, sizes, rng, l2=1e-4, lr=1e-3):
        w, b = [], []
        for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
            bound = np.sqrt(6.0 / (fan_in + fan_out))
            w.append(rng.uniform(-bound, bound, (fan_in, fan_out)))
            b.append(rng.uniform(-bound, bound, fan_out))
        # All parameters lie in one array, which a step updates at once; ``w`` and ``b`` are views of it.
        self.params = np.concatenate([p.ravel() for p in w + b])
        self.grads, self.m, self.v, self.part = (np.zeros_like(self.params) for _ in range(4))
        self.n_weights = sum(p.size for p in w)
        ends = np.cumsum([p.size for p in w + b])
        views = lambda flat: [flat[end - p.size:end].reshape(p.shape) for end, p in zip(ends, w + b)]
        self.w, self.b = views(self.params)[:len(w)], views(self.params)[len(w):]
        self.gw, self.gb = views(self.grads)[:len(w)], views(self.grads)[len(w):]
        self.l2, self.lr, self.t = l2, lr, 0

    def forward(self, x):
        acts = [x]
        for i, (w, b) in enumerate(zip(self.w, self.b)):
            z = acts[-1] @ w
            z += b
            acts.append(np.maximum(z, 0.0, out=z) if i < len(self.w) - 1 else z)
        return acts

    def predict(self, x):
        return self.forward(x)[-1][:, 0]

    def step(self, x, y):
        acts = self.forward(x)
        n = len(x)
        delta = (acts[-1][:, 0] - y)[:, None] / n
        for i in range(len(self.w) - 1, -1, -1):
            np.matmul(acts[i].T, delta, out=self.gw[i])
            delta.sum(axis=0, out=self.gb[i])
            if i:
                # For a single output the product is an outer one, which needs no matrix routine.
                delta = delta * self.w[i].T if delta.shape[1] == 1 else delta @ self.w[i].T
                delta *= acts[i] > 0
        k, g, m, v, part = self.n_weights, self.grads, self.m, self.v, self.part
        np.multiply(self.params[:k], self.l2, out=part[:k])
        part[:k] /= n
        g[:k] += part[:k]
        self.t += 1
        b1, b2, eps = 0.9, 0.999, 1e-8
        m *= b1
        m += np.multiply(g, 1 - b1, out=part)
        v *= b2
        np.multiply(g, 1 - b2, out=part)
        part *= g
        v += part
        # The step is lr * mh / (sqrt(vh) + eps), with the moments corrected for their start at 0.
        np.divide(v, 1 - b2 ** self.t, out=part)
        np.sqrt(part, out=part)
        part += eps
        np.divide(m, 1 - b1 ** self.t, out=g)
        g *= self.lr
        g /= part
        self.params -= g

    def export(self, centre, scale):
        """The weights as JSON, with what turns an output into a load."""
        return json.dumps({"w": [w.tolist() for w in self.w], "b": [b.tolist() for b in self.b], "centre": centre, "scale": scale})


def train_mlp(x, y, seed, hidden=(64, 32), max_epochs=400, batch=200, patience=10, tol=1e-3,
              val_share=0.1):
    """Train with early stopping on a held-back share of the rows; returns the best network."""
    rng = np.random.default_rng(seed)
    idx = rng.permutation(len(x))
    n_val = max(1, int(round(val_share * len(x))))
    val, fit = idx[:n_val], idx[n_val:]
    x_val, y_val = x[val], y[val]
    net = _MLP([x.shape[1], *hidden, 1], rng)
    best, best_state, stale = np.inf, None, 0
    for _ in range(max_epochs):
        order = rng.permutation(fit)
        x_now, y_now = x[order], y[order]
        for s in range(0, len(order), batch):
            net.step(x_now[s:s + batch], y_now[s:s + batch])
        score = float(np.mean((net.predict(x_val) - y_val) ** 2))
        if score < best - tol:
            best, stale = score, 0
            best_state = net.params.copy()
        else:
            stale += 1
            if stale >= patience:
                break
    if best_state is not None:
        net.params[:] = best_state
    return net


def mlp_forecast(scaled: DataFrame, key: str = "source_id", min_train: int = 100, seed: int = SEED) -> DataFrame:
    """Per series network trained on scaled train rows, predicting the test rows; none for under ``min_train`` train rows.

    Returns (key, time, actual, prediction, weights) with the network weights as
    JSON on the first row of the series; rerunning gives the same predictions.
    """
    cols = [key, "time", "split", *FEATURES, TARGET]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("time")
        train, test = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
        empty = pd.DataFrame({key: pd.Series(dtype="int64"), "time": pd.Series(dtype="datetime64[us]"),
                              "actual": pd.Series(dtype="float64"), "prediction": pd.Series(dtype="float64"),
                              "weights": pd.Series(dtype="object")})
        if len(train) < min_train or test.empty:
            return empty
        sid = int(pdf[key].iloc[0])
        x = train[list(FEATURES)].to_numpy(dtype=float)
        y = train[TARGET].to_numpy(dtype=float)
        # A small meter's errors would else end the training at once.
        centre, scale = y.mean(), y.std() or 1.0
        net = train_mlp(x, (y - centre) / scale, seed=[seed, sid & 0xFFFFFFFF, sid >> 32])
        pred = net.predict(test[list(FEATURES)].to_numpy(dtype=float)) * scale + centre
        return pd.DataFrame({key: test[key].to_numpy(), "time": test["time"].to_numpy(),
                             "actual": test[TARGET].to_numpy(dtype=float), "prediction": pred,
                             "weights": [net.export(centre, scale), *[None] * (len(test) - 1)]})

    schema = f"{key} long, time timestamp, actual double, prediction double, weights string"
    return scaled.select(*cols).groupBy(key).applyInPandas(fit, schema)


def forecast_metrics(table: DataFrame, key: str = "source_id") -> DataFrame:
    """MAE, RMSE and floored MAPE per series and model, rounded 3, 3 and 1."""
    long = table.unpivot([key, "time", "actual"], [c for _, c in MODELS], "_col", "prediction")
    names = F.create_map(*[x for name, col in MODELS for x in (F.lit(col), F.lit(name))])
    long = long.filter(F.col("prediction").isNotNull()).withColumn("model", names[F.col("_col")])
    e = F.col("prediction") - F.col("actual")
    return long.groupBy(key, "model").agg(
        F.round(F.avg(F.abs(e)), 3).alias("mae"),
        F.round(F.sqrt(F.avg(e * e)), 3).alias("rmse"),
        F.round(F.lit(100.0) * F.avg(F.abs(e) / F.greatest(F.abs(F.col("actual")), F.lit(MAPE_FLOOR))), 1)
        .alias("mape"))


def model_order(model) -> "F.Column":
    """0, 1, 2 for the naive, ridge and neural models: the tie order."""
    expr = None
    for i, (name, _) in enumerate(MODELS):
        expr = F.when(model == name, F.lit(i)) if expr is None else expr.when(model == name, F.lit(i))
    return expr
