"""Two-branch risk classifier over title and description TF-IDF, trained data-parallel.

Network: each field passes a dense layer of 16 units with ReLU and dropout 0.3;
the two outputs are concatenated and pass a dense layer of 8 units with ReLU and
dropout, then one logit.  Loss is class-weighted binary cross-entropy; the
optimiser is Adam with L2 weight decay on shuffled mini-batches.

Training runs one Spark job per epoch (federated averaging, McMahan et al.,
2017): the current weights and optimiser moments are broadcast, every partition
takes mini-batch steps over its own rows with NumPy, and the per-partition
results are averaged by row count.  Only weights travel to the driver; rows
never do.  Partitions are sized so that each takes several steps per epoch.
Scoring is a ``mapInPandas`` over broadcast weights without dropout, so it is
deterministic and independent of partitioning.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomescope.session import ship_package

PARAM_NAMES = ("Wt", "bt", "Wd", "bd", "W1", "b1", "W2", "b2")
SCORE_SLICE_ROWS = 512


@dataclass(frozen=True)
class NetSettings:
    """Network and optimiser settings.

    The step is large and the batches small, so that a few hundred rows move the
    output off the prior within 15 epochs.  ``most_partitions`` bounds the weights
    that the driver averages; further rows give each partition more steps.
    """

    hidden: int = 16
    merged: int = 8
    dropout: float = 0.3
    learning_rate: float = 5e-3
    batch_size: int = 64
    epochs: int = 15
    weight_decay: float = 1e-3
    early_stopping: bool = False
    max_epochs: int = 100
    lr_patience: int = 2
    stop_patience: int = 7
    min_delta: float = 1e-4
    seed: int = 42
    min_steps_per_partition: int = 8
    most_partitions: int = 64


def init_params(n_title: int, n_desc: int, s: NetSettings) -> dict[str, np.ndarray]:
    """Uniform initialisation in +/- 1/sqrt(fan_in), as dense layers usually start."""
    rng = np.random.default_rng(s.seed)

    def layer(fan_in, fan_out):
        bound = 1.0 / math.sqrt(max(fan_in, 1))
        return rng.uniform(-bound, bound, (fan_in, fan_out)), rng.uniform(-bound, bound, fan_out)

    Wt, bt = layer(n_title, s.hidden)
    Wd, bd = layer(n_desc, s.hidden)
    W1, b1 = layer(2 * s.hidden, s.merged)
    W2, b2 = layer(s.merged, 1)
    return {"Wt": Wt, "bt": bt, "Wd": Wd, "bd": bd, "W1": W1, "b1": b1, "W2": W2, "b2": b2}


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def unpack(blob: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k] for k in z.files}


def matrix(indices: pd.Series, values: pd.Series, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of (index array, value array) pairs as a matrix of the columns that occur, and these columns.

    A batch has a small part of the vocabulary, so the first layer skips all other weights."""
    some = [i is not None and len(i) > 0 for i in indices]
    at = np.flatnonzero(some)
    if not len(at):
        return np.zeros((len(some), 0)), np.zeros(0, dtype=np.int64)
    idx = [i for i, x in zip(indices, some) if x]
    flat = np.concatenate(idx).astype(np.int64)
    place = np.zeros(width, dtype=np.int64)
    place[flat] = 1
    columns = np.flatnonzero(place)
    place[columns] = np.arange(len(columns))
    out = np.zeros((len(some), len(columns)))
    out[np.repeat(at, [len(i) for i in idx]), place[flat]] = np.concatenate([v for v, x in zip(values, some) if x])
    return out, columns


def forward(p, Xt, Xd, rng=None, dropout=0.0):
    at = Xt[0] @ p["Wt"][Xt[1]] + p["bt"]
    ad = Xd[0] @ p["Wd"][Xd[1]] + p["bd"]
    ht, hd = np.maximum(at, 0), np.maximum(ad, 0)
    h = np.concatenate([ht, hd], axis=1)
    mask_h = mask_z = None
    if rng is not None and dropout > 0:
        keep = 1.0 - dropout
        mask_h = (rng.random(h.shape) < keep) / keep
        h = h * mask_h
    a1 = h @ p["W1"] + p["b1"]
    z = np.maximum(a1, 0)
    if rng is not None and dropout > 0:
        keep = 1.0 - dropout
        mask_z = (rng.random(z.shape) < keep) / keep
        z = z * mask_z
    logit = (z @ p["W2"] + p["b2"])[:, 0]
    return logit, (at, ad, h, a1, z, mask_h, mask_z)


def weighted_bce(logit: np.ndarray, y: np.ndarray, pos_weight: float) -> np.ndarray:
    """Per-row -(w y log s(x) + (1 - y) log(1 - s(x))), computed stably."""
    log_sig = -np.logaddexp(0, -logit)
    log_one_minus = -np.logaddexp(0, logit)
    return -(pos_weight * y * log_sig + (1 - y) * log_one_minus)


def gradients(p, Xt, Xd, y, pos_weight, rng, dropout):
    logit, (at, ad, h, a1, z, mask_h, mask_z) = forward(p, Xt, Xd, rng, dropout)
    n = len(y)
    sig = 1.0 / (1.0 + np.exp(-logit))
    dlogit = (sig * (pos_weight * y + 1 - y) - pos_weight * y) / n
    g = {}
    g["W2"] = z.T @ dlogit[:, None]
    g["b2"] = np.array([dlogit.sum()])
    dz = dlogit[:, None] @ p["W2"].T
    if mask_z is not None:
        dz = dz * mask_z
    da1 = dz * (a1 > 0)
    g["W1"] = h.T @ da1
    g["b1"] = da1.sum(axis=0)
    dh = da1 @ p["W1"].T
    if mask_h is not None:
        dh = dh * mask_h
    k = p["Wt"].shape[1]
    dat = dh[:, :k] * (at > 0)
    dad = dh[:, k:] * (ad > 0)
    g["Wt"], g["Wd"] = np.zeros_like(p["Wt"]), np.zeros_like(p["Wd"])
    g["Wt"][Xt[1]] = Xt[0].T @ dat
    g["bt"] = dat.sum(axis=0)
    g["Wd"][Xd[1]] = Xd[0].T @ dad
    g["bd"] = dad.sum(axis=0)
    return weighted_bce(logit, y, pos_weight).sum(), g


def adam_step(p, m, v, g, t, lr, wd, b1=0.9, b2=0.999, eps=1e-8):
    """One step in place: ``p``, ``m`` and ``v`` are changed, and ``g`` is used up."""
    for k in PARAM_NAMES:
        grad = g[k]
        grad += wd * p[k]
        step = (1 - b1) * grad
        m[k] *= b1
        m[k] += step
        np.multiply(grad, 1 - b2, out=step)
        step *= grad
        v[k] *= b2
        v[k] += step
        np.divide(m[k], 1 - b1**t, out=step)
        step *= lr
        np.divide(v[k], 1 - b2**t, out=grad)
        np.sqrt(grad, out=grad)
        grad += eps
        step /= grad
        p[k] -= step


def train_epoch(rows: DataFrame, state_b, widths: tuple[int, int], s: NetSettings, epoch: int, lr: float,
                pos_weight: float) -> DataFrame:
    """One epoch: each partition trains from the broadcast state on its rows."""
    n_title, n_desc = widths

    def run(batches):
        from pyspark import TaskContext

        state = unpack(state_b.value)
        p = {k: state[k].copy() for k in PARAM_NAMES}
        m = {k: state["m_" + k].copy() for k in PARAM_NAMES}
        v = {k: state["v_" + k].copy() for k in PARAM_NAMES}
        t = int(state["t"][0])
        pid = TaskContext.get().partitionId() if TaskContext.get() else 0
        rng = np.random.default_rng([s.seed, epoch, pid])
        n_rows, loss_sum = 0, 0.0
        # One Arrow batch is in memory at a time; its rows are shuffled.
        for part in batches:
            order = rng.permutation(len(part))
            for start in range(0, len(order), s.batch_size):
                chunk = part.iloc[order[start:start + s.batch_size]]
                Xt = matrix(chunk["t_idx"], chunk["t_w"], n_title)
                Xd = matrix(chunk["d_idx"], chunk["d_w"], n_desc)
                y = chunk["label"].to_numpy(dtype=np.float64)
                loss, g = gradients(p, Xt, Xd, y, pos_weight, rng, s.dropout)
                t += 1
                adam_step(p, m, v, g, t, lr, s.weight_decay)
                loss_sum += loss
            n_rows += len(part)
        if not n_rows:
            return
        out = dict(p)
        out.update({"m_" + k: m[k] for k in PARAM_NAMES})
        out.update({"v_" + k: v[k] for k in PARAM_NAMES})
        out["t"] = np.array([t])
        yield pd.DataFrame({"n": [n_rows], "loss": [loss_sum], "blob": [pack(out)]})

    return rows.mapInPandas(run, "n long, loss double, blob binary")


def average_states(results: list, keys) -> dict[str, np.ndarray]:
    total = sum(r["n"] for r in results)
    states = [(r["n"], unpack(r["blob"])) for r in results]
    avg = {}
    for k in keys:
        avg[k] = sum(n * st[k] for n, st in states) / total
    avg["t"] = np.array([max(int(st["t"][0]) for _, st in states)])
    return avg


def score(rows: DataFrame, params_b, widths: tuple[int, int], keep: list[str]) -> DataFrame:
    """Logit, probability and class (1 when probability > 0.5) per row."""
    n_title, n_desc = widths
    ship_package(rows.sparkSession)
    out_schema = ", ".join(
        [f"{c} {t}" for c, t in rows.select(*keep).dtypes] + ["logit double", "probability double", "predicted int"]
    )

    def run(batches):
        p = unpack(params_b.value)
        for pdf in batches:
            # Rows are made dense a slice at a time, so memory per task stays
            # bounded by the slice and the vocabulary widths, not the batch.
            for start in range(0, len(pdf), SCORE_SLICE_ROWS):
                part = pdf.iloc[start:start + SCORE_SLICE_ROWS]
                Xt = matrix(part["t_idx"], part["t_w"], n_title)
                Xd = matrix(part["d_idx"], part["d_w"], n_desc)
                logit, _ = forward(p, Xt, Xd)
                prob = 1.0 / (1.0 + np.exp(-logit))
                res = part[keep].copy()
                res["logit"] = logit
                res["probability"] = prob
                res["predicted"] = (prob > 0.5).astype(np.int32)
                yield res

    return rows.mapInPandas(run, out_schema)


def training_partitions(n_rows: int, s: NetSettings) -> int:
    """Depends on the rows and the settings alone, so that the cluster's size does not change the network."""
    return max(1, min(s.most_partitions, n_rows // (s.batch_size * s.min_steps_per_partition)))


def fit(train: DataFrame, val: DataFrame, widths: tuple[int, int], pos_weight: float, s: NetSettings = NetSettings(),
        metrics_fn=None):
    """Trains the network; returns (best parameters, per-epoch history rows).

    ``metrics_fn(scored_val, pos_weight)`` returns a dict with ``log_loss``,
    ``accuracy``, ``precision``, ``recall``, ``f1`` and ``auc_score``.
    """
    spark = train.sparkSession
    ship_package(spark)
    n_train = train.count()
    parts = training_partitions(n_train, s)
    train = train.repartition(parts, "item_id").sortWithinPartitions("item_id").persist()
    params = init_params(widths[0], widths[1], s)
    state = dict(params)
    state.update({"m_" + k: np.zeros_like(v) for k, v in params.items()})
    state.update({"v_" + k: np.zeros_like(v) for k, v in params.items()})
    state["t"] = np.array([0])
    keys = [k for k in state if k != "t"]
    lr = s.learning_rate
    history = []
    best = (math.inf, None, None)
    since_best = since_lr = 0
    epochs = s.max_epochs if s.early_stopping else s.epochs
    for epoch in range(1, epochs + 1):
        state_b = spark.sparkContext.broadcast(pack(state))
        results = train_epoch(train, state_b, widths, s, epoch, lr, pos_weight).collect()
        state = average_states(results, keys)
        train_loss = sum(r["loss"] for r in results) / max(sum(r["n"] for r in results), 1)
        params = {k: state[k] for k in PARAM_NAMES}
        params_b = spark.sparkContext.broadcast(pack(params))
        scored = score(val, params_b, widths, ["item_id", "label"]).persist()  # the figures take several passes
        m = metrics_fn(scored, pos_weight)
        scored.unpersist()
        history.append(dict(epoch=epoch, train_loss=float(train_loss), val_loss=m["log_loss"], val_accuracy=m["accuracy"],
                            val_precision=m["precision"], val_recall=m["recall"], val_f1=m["f1"], val_auc=m["auc_score"],
                            learning_rate=lr))
        if m["log_loss"] < best[0] - (s.min_delta if s.early_stopping else 0.0):
            best = (m["log_loss"], epoch, {k: v.copy() for k, v in params.items()})
            since_best = since_lr = 0
        else:
            since_best += 1
            since_lr += 1
        if s.early_stopping:
            if since_lr > s.lr_patience:
                lr *= 0.5
                since_lr = 0
            if since_best >= s.stop_patience:
                break
    train.unpersist()
    return best[2], history, best[1]
