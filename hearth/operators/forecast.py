"""Per-site neural forecasters: fit, score, errors and validation frames.

One small network per site and target (21 inputs, 10 tanh hidden units, linear
output) forecasts a zone temperature two hours ahead.  Fitting is the only step that
runs Python on executors: rows are grouped by ``(site_id, target)`` and each group is
fitted with Levenberg-Marquardt in NumPy (Hagan and Menhaj, 1994).  A group holds one
site's training rows, whose count is bounded by the time span (one row per 20 minutes
of log), not by fleet size; scale comes from the number of sites.

Scoring is a plain arithmetic column expression over the weights array (``tanh`` of
weighted sums), so it stays in the JVM under whole-stage codegen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.timefns import plus_seconds
from hearth.operators.blocks import FEATURES, HORIZON_S, LABELS, training_set
from hearth.operators.numbering import number_rows

N_INPUTS = len(FEATURES)
N_HIDDEN = 10
N_WEIGHTS = N_HIDDEN * N_INPUTS + N_HIDDEN + N_HIDDEN + 1
MAX_EPOCHS = 400
SEED = 20240105
# Damping schedule of the Marquardt step.
MU_START, MU_DEC, MU_INC, MU_MAX = 1e-3, 0.1, 10.0, 1e10
# Training stops early once this many accepted steps in a row each cut the squared
# error by less than this fraction.
STALL_EPOCHS, STALL_TOLERANCE = 10, 1e-6

MODEL_SCHEMA = (
    "site_id BIGINT, target STRING, n_rows BIGINT, rmse DOUBLE, weights ARRAY<DOUBLE>, "
    "x_min ARRAY<DOUBLE>, x_max ARRAY<DOUBLE>, y_min DOUBLE, y_max DOUBLE"
)


def _scale(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    span = hi - lo
    out = np.zeros_like(x, dtype=float)
    ok = span > 0
    out[..., ok] = 2.0 * (x[..., ok] - lo[ok]) / span[ok] - 1.0
    return out


def _unpack(theta: np.ndarray):
    w = theta[: N_HIDDEN * N_INPUTS].reshape(N_HIDDEN, N_INPUTS)
    b = theta[N_HIDDEN * N_INPUTS: N_HIDDEN * N_INPUTS + N_HIDDEN]
    v = theta[N_HIDDEN * N_INPUTS + N_HIDDEN: N_HIDDEN * N_INPUTS + 2 * N_HIDDEN]
    c = theta[-1]
    return w, b, v, c


def _forward(theta: np.ndarray, xs: np.ndarray):
    w, b, v, c = _unpack(theta)
    h = np.tanh(xs @ w.T + b)
    return h, h @ v + c


def _jacobian(theta: np.ndarray, xs: np.ndarray, h: np.ndarray) -> np.ndarray:
    _, _, v, _ = _unpack(theta)
    dh = (1.0 - h * h) * v  # n x hidden
    jw = (dh[:, :, None] * xs[:, None, :]).reshape(xs.shape[0], -1)
    return np.hstack([jw, dh, h, np.ones((xs.shape[0], 1))])


def fit_network(xs: np.ndarray, ys: np.ndarray, epochs: int = MAX_EPOCHS, seed: int = SEED) -> np.ndarray:
    """Levenberg-Marquardt fit on scaled inputs and targets; returns the 231 weights.

    The output layer starts at the constant mean predictor and only error-reducing
    steps are accepted, so the fitted error never exceeds the targets' spread.
    """
    rng = np.random.default_rng(seed)
    theta = np.concatenate([
        rng.uniform(-0.5, 0.5, N_HIDDEN * N_INPUTS),
        rng.uniform(-0.5, 0.5, N_HIDDEN),
        np.zeros(N_HIDDEN),
        [float(ys.mean()) if len(ys) else 0.0],
    ])
    h, out = _forward(theta, xs)
    err = out - ys
    sse = float(err @ err)
    mu = MU_START
    eye = np.eye(theta.size)
    stalled = 0
    for _ in range(epochs):
        jac = _jacobian(theta, xs, h)
        jtj = jac.T @ jac
        grad = jac.T @ err
        if not np.isfinite(grad).all() or np.linalg.norm(grad) < 1e-10:
            break
        improved = False
        while mu <= MU_MAX:
            try:
                step = np.linalg.solve(jtj + mu * eye, grad)
            except np.linalg.LinAlgError:
                mu *= MU_INC
                continue
            cand = theta - step
            h_c, out_c = _forward(cand, xs)
            err_c = out_c - ys
            sse_c = float(err_c @ err_c)
            if np.isfinite(sse_c) and sse_c < sse:
                stalled = stalled + 1 if sse - sse_c < STALL_TOLERANCE * sse else 0
                theta, h, err, sse = cand, h_c, err_c, sse_c
                mu *= MU_DEC
                improved = True
                break
            mu *= MU_INC
        if not improved or sse <= 1e-20 or stalled >= STALL_EPOCHS:
            break
    return theta


def _fit_group(pdf: pd.DataFrame, epochs: int) -> pd.DataFrame:
    pdf = pdf.sort_values(["block", *FEATURES, "y"])  # rows arrive in any order; sums depend on it
    site_id = int(pdf["site_id"].iloc[0])
    target = str(pdf["target"].iloc[0])
    x = pdf[FEATURES].to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    x_min, x_max = x.min(axis=0), x.max(axis=0)
    y_min, y_max = float(y.min()), float(y.max())
    xs = _scale(x, x_min, x_max)
    ys = _scale(y[:, None], np.array([y_min]), np.array([y_max]))[:, 0]
    theta = fit_network(xs, ys, epochs)
    _, out = _forward(theta, xs)
    pred = y_min + (out + 1.0) * (y_max - y_min) / 2.0
    rmse = float(np.sqrt(np.mean((pred - y) ** 2)))
    return pd.DataFrame([{
        "site_id": site_id, "target": target, "n_rows": int(len(y)), "rmse": rmse,
        "weights": theta.tolist(), "x_min": x_min.tolist(), "x_max": x_max.tolist(),
        "y_min": y_min, "y_max": y_max,
    }])


def long_targets(training: DataFrame) -> DataFrame:
    """One row per training row and target with a known label (column ``y``)."""
    pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y")) for t in LABELS])
    return training.select("site_id", "block", *FEATURES, F.inline(pairs)).filter(F.col("y").isNotNull())


def fit_forecast_models(training: DataFrame, epochs: int = MAX_EPOCHS) -> DataFrame:
    """Fit one network per site and target; rows with a NULL target are skipped."""
    spark = training.sparkSession
    # An explicit partition count keeps adaptive execution from merging the (small)
    # input into a few tasks, which would run the fits one after another.
    # Several partitions per core keep hash collisions between groups from piling fits
    # into a few long tasks.
    parts = 4 * max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = long_targets(training).select("site_id", "target", "block", *FEATURES, "y").repartition(parts, "site_id", "target")
    return rows.groupBy("site_id", "target").applyInPandas(lambda pdf: _fit_group(pdf, epochs), MODEL_SCHEMA)


def predict(features: list[Column]) -> Column:
    """Network output in degrees for rows carrying ``weights``, ``x_min``, ``x_max``,
    ``y_min`` and ``y_max``.  Written as plain arithmetic (no lambdas) so whole-stage
    codegen compiles the 231-weight forward pass directly."""
    w, lo, hi = F.col("weights"), F.col("x_min"), F.col("x_max")
    scaled = [
        F.when(hi[k] == lo[k], F.lit(0.0)).otherwise(F.lit(2.0) * (x - lo[k]) / (hi[k] - lo[k]) - F.lit(1.0))
        for k, x in enumerate(features)
    ]
    out = w[N_HIDDEN * N_INPUTS + 2 * N_HIDDEN]
    for j in range(N_HIDDEN):
        pre = w[N_HIDDEN * N_INPUTS + j]
        for k in range(N_INPUTS):
            pre = pre + w[j * N_INPUTS + k] * scaled[k]
        out = out + w[N_HIDDEN * N_INPUTS + N_HIDDEN + j] * F.tanh(pre)
    return F.col("y_min") + (out + F.lit(1.0)) * (F.col("y_max") - F.col("y_min")) / F.lit(2.0)


def score_forecast(training: DataFrame, models: DataFrame) -> DataFrame:
    """Actual and predicted value per training row and target with a model."""
    pairs = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("actual")) for t in LABELS])
    rows = training.select("site_id", "block", "ts", *FEATURES, F.inline(pairs))
    joined = rows.join(models.select("site_id", "target", "weights", "x_min", "x_max", "y_min", "y_max"),
                       ["site_id", "target"])
    predicted = predict([F.col(c) for c in FEATURES])
    return joined.select("site_id", "block", "ts", "target", "actual", predicted.alias("predicted"))


def forecast_rmse(scored: DataFrame) -> DataFrame:
    known = F.col("actual").isNotNull()
    return scored.groupBy("site_id", "target").agg(
        F.count(F.when(known, 1)).alias("n_rows"),
        F.sqrt(F.avg(F.when(known, F.pow(F.col("predicted") - F.col("actual"), 2)))).alias("rmse"),
    )


def sample_days(bounds: DataFrame, n: int = 10, seed: int = 7) -> DataFrame:
    """``n`` days drawn uniformly with replacement from [start, end) of the one-row
    ``bounds`` (columns ``start`` and ``end``); draw k takes an md5-derived offset."""
    draws = bounds.select("start", "end", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("draw"))
    ndays = F.datediff("end", "start")
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("draw").cast("string"))), 1, 8), 16, 10)
    offset = F.pmod(h.cast("bigint"), ndays.cast("bigint")).cast("int")
    return draws.filter(ndays > 0).select(F.col("draw").cast("int").alias("draw"),
                                          F.date_add("start", offset).alias("day"))


# Series of the validation frame: the target's channel now, 1 h and 2 h earlier.
VALIDATION_LAGS = [("now", "0h"), ("1h", "1h"), ("2h", "2h")]


def validation_frame(draws: DataFrame, training: DataFrame, scored: DataFrame) -> DataFrame:
    """Per draw, site and target: five series over the scored rows of [D, D + 1 day]."""
    # A row at exactly midnight belongs to the day before too (both midnights count).
    days = F.when(F.col("ts") == F.to_date("ts").cast("timestamp"),
                  F.array(F.to_date("ts"), F.date_sub(F.to_date("ts"), 1))).otherwise(F.array(F.to_date("ts")))
    lagged = training.select("site_id", "block", *[f"{c[2:]}_{s}" for c in LABELS for _, s in VALIDATION_LAGS])
    s = scored.join(lagged, ["site_id", "block"]).withColumn("day", F.explode(days))
    # draws is n rows (n is a parameter), so broadcasting it has a fixed bound.
    matched = s.join(F.broadcast(draws), "day")
    series = []
    for name, sfx in VALIDATION_LAGS:
        val = None
        for t in LABELS:
            col = F.col(f"{t[2:]}_{sfx}")
            val = F.when(F.col("target") == t, col) if val is None else val.when(F.col("target") == t, col)
        series.append(F.struct(F.lit(name).alias("series"), val.alias("value")))
    series.append(F.struct(F.lit("actual").alias("series"), F.col("actual").alias("value")))
    series.append(F.struct(F.lit("predicted").alias("series"), F.col("predicted").alias("value")))
    return matched.select("draw", "day", "site_id", "target", "ts", F.inline(F.array(*series)))


def split_by_time(training: DataFrame) -> DataFrame:
    """Training rows with ``test_from``, and ``is_test`` for the last fifth of each site's rows.

    Earlier rows stay only if their label, two hours ahead, was known when the test part begins.
    Sites with fewer than five rows have no test part and give no rows."""
    numbered = number_rows(training, ["site_id"], [F.col("block")], F.to_date("ts"))
    numbered = numbered.withColumn("is_test", F.col("_rn") >= F.col("_n") - F.floor(F.col("_n") / 5)).drop("_rn", "_n")
    begins = numbered.filter("is_test").groupBy("site_id").agg(F.min("ts").alias("test_from"))
    known = plus_seconds("ts", HORIZON_S) <= F.col("test_from")
    return numbered.join(begins, "site_id").filter(F.col("is_test") | known)


def backtest(rows: DataFrame, models: DataFrame, scored: DataFrame) -> DataFrame:
    """Per site and target, errors on rows that the models never saw, beside the no-change forecast.

    ``rows`` is split_by_time(), ``models`` fitted on its training part, ``scored`` its test part
    as score_forecast() gives it."""
    test = rows.filter("is_test")
    begins = test.groupBy("site_id").agg(F.first("test_from").alias("test_from"))
    found = forecast_rmse(scored).filter("n_rows > 0").select("site_id", "target", F.col("n_rows").alias("n_test"), F.col("rmse").alias("rmse_model"))
    still = persistence_rmse(test).select("site_id", "target", F.col("rmse").alias("rmse_persistence"))
    fitted = models.select("site_id", "target", F.col("n_rows").alias("n_train"), F.col("rmse").alias("rmse_train"))
    return fitted.join(found, ["site_id", "target"]).join(still, ["site_id", "target"]).join(begins, "site_id").select(
        "site_id", "target", "test_from", "n_train", "n_test", "rmse_train", "rmse_model", "rmse_persistence")


def next_hours(blocks: DataFrame, models: DataFrame) -> DataFrame:
    """Forecasts from the blocks whose forecast time lies past the end of their site's log."""
    last = blocks.groupBy("site_id").agg(F.max("ts").alias("last_ts"))
    inputs = training_set(blocks, require_label=False).join(last, "site_id").filter(plus_seconds("ts", HORIZON_S) > F.col("last_ts"))
    current = F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"{t[2:]}_0h").alias("current")) for t in LABELS])
    rows = inputs.select("site_id", "block", "ts", *FEATURES, F.inline(current)).join(
        models.select("site_id", "target", "weights", "x_min", "x_max", "y_min", "y_max"), ["site_id", "target"])
    return rows.select("site_id", "block", "target", "ts", plus_seconds("ts", HORIZON_S).alias("forecast_ts"), "current",
                       predict([F.col(c) for c in FEATURES]).alias("predicted"))


def persistence_rmse(training: DataFrame) -> DataFrame:
    """Error of the no-change forecast: each target predicted by its channel's current
    block value (y_ta_u by ta_u_0h and so on), per site and target, over training rows
    with a known label.  It is the bar a fitted model has to clear."""
    pairs = F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).alias("actual"), F.col(f"{t[2:]}_0h").alias("predicted"))
        for t in LABELS
    ])
    rows = training.select("site_id", F.inline(pairs)).filter(F.col("actual").isNotNull())
    return rows.groupBy("site_id", "target").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
    )
