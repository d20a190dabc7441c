"""A dense ReLU regression network trained data-parallel on Spark.

MLlib has no multilayer regressor, so the network is a few NumPy arrays.
Training never collects rows: the encoded rows are first reduced to cells
``(active inputs, row count, label sum)``, because for squared error the
count-weighted loss over cell means has the same gradient as the loss over
the rows.  Each round broadcasts the weights, every partition of the cells
runs a few local epochs of mini-batch Adam through ``mapInArrow``, and the
driver averages the returned weights by row count (federated averaging,
McMahan et al. 2017).  Only weights cross to the driver.

An input is one value of a category, so a row has few active ones however many
there are.  The first layer adds up the weights of those alone, a step updates
only the weights that its batch used, and a partition returns only those that
its cells use.  The first layer takes 1 KB for each value at the default width.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class NetworkSettings:
    layer_widths: list[int] = field(default_factory=lambda: [128, 64, 32])
    epochs: int = 150
    batch_size: int = 30
    learning_rate: float = 0.001
    last_activation: str = "linear"
    loss: str = "mean_squared_error"
    rounds: int = 15
    seed: int = 42


def init_weights(n_inputs: int, widths: list[int], seed: int) -> list[np.ndarray]:
    """He-initialised weights and zero biases, flattened as [W1, b1, W2, b2, ...]."""
    rng = np.random.default_rng(seed)
    sizes = [n_inputs] + list(widths) + [1]
    params = []
    for a, b in zip(sizes, sizes[1:]):
        params.append(rng.normal(0.0, np.sqrt(2.0 / max(a, 1)), size=(a, b)))
        params.append(np.zeros(b))
    return params


def padded_inputs(active: list) -> np.ndarray:
    """Index lists as rows of equal length, filled up with -1."""
    x = np.full((len(active), max((len(a) for a in active if a is not None), default=0)), -1, dtype=np.int64)
    for i, idx in enumerate(active):
        if idx is not None and len(idx):
            x[i, :len(idx)] = idx
    return x


def forward(params: list[np.ndarray], x: np.ndarray, last_activation: str = "linear"):
    """Outputs and the activations of each layer but the input, kept for backpropagation.

    ``x`` holds the active inputs of each row (see ``padded_inputs``).
    """
    z, n_layers = np.zeros((len(x), params[0].shape[1])), len(params) // 2
    for column in x.T:
        used = column >= 0
        z[used] += params[0][column[used]]
    acts = []
    for layer in range(n_layers):
        z = (acts[-1] @ params[2 * layer] if layer else z) + params[2 * layer + 1]
        acts.append(np.maximum(z, 0.0) if layer < n_layers - 1 or last_activation == "relu" else z)
    return acts[-1][:, 0], acts


def gradients(params, x, y, w, last_activation="linear"):
    """Gradient of the weighted mean squared error sum(w (y - p)^2) / sum(w).

    Returns the inputs in use and one array for each parameter; that of the first
    layer has a row for each input in use.
    """
    pred, acts = forward(params, x, last_activation)
    delta = (2.0 * w * (pred - y) / w.sum())[:, None]
    if last_activation == "relu":
        delta = delta * (acts[-1] > 0)
    grads = [None] * len(params)
    for layer in range(len(params) // 2 - 1, 0, -1):
        grads[2 * layer] = acts[layer - 1].T @ delta
        grads[2 * layer + 1] = delta.sum(axis=0)
        delta = (delta @ params[2 * layer].T) * (acts[layer - 1] > 0)
    row, column = np.nonzero(x >= 0)
    used, places = np.unique(x[row, column], return_inverse=True)
    grads[0], grads[1] = np.zeros((len(used), params[0].shape[1])), delta.sum(axis=0)
    np.add.at(grads[0], places, delta[row])
    return used, grads


def local_adam(params, x, y, w, epochs, batch_size, lr, last_activation, rng):
    """Mini-batch Adam over weighted cells; returns the updated parameters.

    Weights of inputs that a batch doesn't use keep their values and moments.
    """
    params = [p.copy() for p in params]
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    b1, b2, eps, t = 0.9, 0.999, 1e-7, 0
    n = len(y)
    for _ in range(epochs):
        order = rng.permutation(n)
        for start in range(0, n, batch_size):
            sel = order[start:start + batch_size]
            used, g = gradients(params, x[sel], y[sel], w[sel], last_activation)
            t += 1
            for i, gi in enumerate(g):
                rows = used if i == 0 else slice(None)
                m[i][rows] = b1 * m[i][rows] + (1 - b1) * gi
                v[i][rows] = b2 * v[i][rows] + (1 - b2) * gi * gi
                mh = m[i][rows] / (1 - b1 ** t)
                vh = v[i][rows] / (1 - b2 ** t)
                params[i][rows] -= lr * mh / (np.sqrt(vh) + eps)
    return params


def training_cells(encoded: DataFrame, label: str) -> DataFrame:
    """Rows reduced to (active inputs, count, label sum); one shuffle, partial-aggregated."""
    return encoded.groupBy("active").agg(F.count("*").alias("n"), F.sum(label).alias("s"))


def fit(cells: DataFrame, partitions: int, n_inputs: int, settings: NetworkSettings, label_mean: float,
        label_std: float) -> list[np.ndarray]:
    """Federated-averaging rounds over the ``partitions`` of ``cells``; a single one has nothing to average."""
    spark = cells.sparkSession
    params = init_weights(n_inputs, settings.layer_widths, settings.seed)
    rounds = max(1, min(settings.rounds, settings.epochs)) if partitions > 1 else 1
    per_round = [settings.epochs // rounds + (1 if r < settings.epochs % rounds else 0)
                 for r in range(rounds)]
    for r, epochs in enumerate(per_round):
        state = spark.sparkContext.broadcast(params)

        def train_partition(batches, state=state, epochs=epochs, r=r):
            from pyspark import TaskContext
            tables = list(batches)
            if not sum(map(len, tables)):
                return
            table = pa.Table.from_batches(tables)
            x = padded_inputs(table.column("active").to_pylist())
            # The order in which shuffled cells arrive differs from run to run.
            order = np.lexsort(x.T) if x.shape[1] else np.arange(len(x))
            x, n, s = x[order], *(table.column(c).to_numpy()[order].astype(float) for c in ("n", "s"))
            # Only the weights of inputs that occur here take part.
            used, places = np.unique(x, return_inverse=True)
            known = used[used >= 0]
            x = places.reshape(x.shape) - (len(used) - len(known))
            start = [state.value[0][known], *state.value[1:]]
            rng = np.random.default_rng([settings.seed, r, TaskContext.get().partitionId()])
            out = local_adam(start, x, (s / n - label_mean) / label_std, n, epochs, settings.batch_size,
                             settings.learning_rate, settings.last_activation, rng)
            yield pa.RecordBatch.from_pydict({
                "weight": [float(n.sum())], "used": [known.tobytes()],
                "changes": [[(a - b).tobytes() for a, b in zip(out, start)]]})

        results = cells.mapInArrow(train_partition, "weight double, used binary, changes array<binary>").collect()
        state.unpersist()
        total = sum(row["weight"] for row in results)
        params = [p.copy() for p in params]
        for row in results:
            used = np.frombuffer(row["used"], dtype=np.int64)
            for i, change in enumerate(row["changes"]):
                rows = used if i == 0 else slice(None)
                params[i][rows] += np.frombuffer(change).reshape(params[i][rows].shape) * (row["weight"] / total)
    return params


def predict_column(active: str, params: list[np.ndarray], last_activation: str, label_mean: float, label_std: float):
    """A pandas UDF column scoring ``active`` index arrays with fixed weights (Arrow batches)."""
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    weights = [p.copy() for p in params]

    @pandas_udf("double")
    def score(col: pd.Series) -> pd.Series:
        pred, _ = forward(weights, padded_inputs(list(col)), last_activation)
        return pd.Series(pred * label_std + label_mean)

    return score(F.col(active))


def params_to_table(params: list[np.ndarray]) -> pa.Table:
    """The parameters as rows of (layer, kind, row, values)."""
    parts = []
    for i, p in enumerate(params):
        rows = p if p.ndim == 2 else p[None, :]
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        parts.append(pa.table({
            "layer": np.full(len(rows), i // 2, dtype=np.int32), "kind": ["Wb"[i % 2]] * len(rows),
            "row": np.arange(len(rows), dtype=np.int32), "values": pa.ListArray.from_arrays(offsets, rows.ravel())}))
    return pa.concat_tables(parts)


def params_from_table(table: pa.Table) -> list[np.ndarray]:
    layer, row = (table[c].to_numpy() for c in ("layer", "row"))
    kind, params = np.array(table["kind"].to_pylist()), []
    for i in range(2 * (layer.max() + 1)):
        own = np.flatnonzero((layer == i // 2) & (kind == "Wb"[i % 2]))
        values = table["values"].take(own[np.argsort(row[own])]).combine_chunks().flatten().to_numpy()
        params.append(values.reshape(len(own), -1) if i % 2 == 0 else values)
    return params
