"""A small recurrent network over words and their characters, in numpy.

A word enters as the sum of an embedding of itself and of its character runs,
so that unseen forms of a known stem are understood. Two gated recurrent units
read a window of words in both directions; attention weighs their states into
one vector, from which the window's log-odds follow. What a word adds to the
gates depends on nothing else, so it is computed once per distinct word.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WINDOW = 64
STRIDE = 32
HIDDEN = 8
EMBEDDING = 16
BUCKETS = 2**16
RUN_LENGTHS = (3, 4, 5)
WORD_BYTES = 24
LEAST_TEXTS = 5
# Letters in lower case; other ASCII characters part words; bytes of other letters stay.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_PAD_GATE = 30.0
_BLOCK = 20_000


def words_of(text: bytes) -> list[bytes]:
    """The words of a text; one of over WORD_BYTES bytes is read as several."""
    words = text.translate(_LETTERS).split()
    if words and max(map(len, words)) > WORD_BYTES:
        words = [w[i:i + WORD_BYTES] for w in words for i in range(0, len(w), WORD_BYTES)]
    return words


def character_runs(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word and its character runs, one word after another, and where each word starts."""
    marked = np.array([b"<" + w + b">" for w in words], dtype=f"S{WORD_BYTES + 2}")
    letters = marked.view(np.uint8).reshape(len(words), WORD_BYTES + 2).astype(np.uint32)
    whole = np.full(len(words), 7, dtype=np.uint32)
    for i in range(letters.shape[1]):
        whole = whole * np.uint32(16777619) ^ letters[:, i]
    codes, there = [whole[:, None]], [np.ones((len(words), 1), dtype=bool)]
    for n in RUN_LENGTHS:
        code = np.full((len(words), letters.shape[1] - n + 1), n, dtype=np.uint32)
        for i in range(n):
            code = (code ^ letters[:, i:letters.shape[1] - n + 1 + i]) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
        codes.append(code)
        there.append(letters[:, n - 1:] > 0)
    valid = np.hstack(there)
    starts = np.concatenate([[0], np.cumsum(valid.sum(axis=1))[:-1]])
    return (np.hstack(codes)[valid] % np.uint32(BUCKETS)).astype(np.int64), starts


def windows_of(count: int) -> np.ndarray:
    """Word numbers of each overlapping window, -1 beyond the end; together they cover all words."""
    starts = np.arange(0, max(1, count - WINDOW + STRIDE), STRIDE)
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < count, at, -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class WindowNetwork:
    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        H = HIDDEN

        def near_zero(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.4 / np.sqrt(shape[0]), shape).astype(np.float32)

        self.weights = {
            "table": np.zeros((BUCKETS, EMBEDDING), np.float32), "inputs": 4 * near_zero(EMBEDDING, 6 * H),
            "gate_bias": np.zeros(6 * H, np.float32), "forward": near_zero(H, 3 * H), "backward": near_zero(H, 3 * H),
            "attention": near_zero(2 * H), "output": 3 * near_zero(2 * H), "bias": np.zeros(1, np.float32)}

    # -------------------------------------------------------------- words
    def embed(self, words: Sequence[bytes]) -> np.ndarray:
        table = self.weights["table"]
        blocks = [np.add.reduceat(table[codes], starts, axis=0)
                  for codes, starts in (character_runs(words[i:i + _BLOCK]) for i in range(0, len(words), _BLOCK))]
        return np.concatenate(blocks) if blocks else np.zeros((0, EMBEDDING), np.float32)

    def gates(self, embedded: np.ndarray) -> np.ndarray:
        """What each word adds to the gates; the last row, for places beyond the end, leaves states as they are."""
        added = embedded @ self.weights["inputs"] + self.weights["gate_bias"]
        pad = np.zeros((1, 6 * HIDDEN), np.float32)
        pad[0, :HIDDEN] = pad[0, 3 * HIDDEN:4 * HIDDEN] = _PAD_GATE
        return np.concatenate([added, pad])

    # ------------------------------------------------------------ windows
    def _read(self, gates: np.ndarray, numbers: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both directions at each place: (places, windows, 2 * HIDDEN)."""
        H, places = HIDDEN, numbers.shape[1]
        states = np.empty((places, len(numbers), 2 * H), np.float32)
        for side, name in enumerate(("forward", "backward")):
            recurrent, h = self.weights[name], np.zeros((len(numbers), H), np.float32)
            own = gates[:, 3 * H * side:3 * H * (side + 1)]
            for t in range(places) if side == 0 else range(places - 1, -1, -1):
                g, u = own[numbers[:, t]], h @ recurrent
                zr = _sigmoid(g[:, :2 * H] + u[:, :2 * H])
                z, r = zr[:, :H], zr[:, H:]
                new = np.tanh(g[:, 2 * H:] + r * u[:, 2 * H:])
                if trace is not None:
                    trace.append((side, t, h, z, r, u[:, 2 * H:], new))
                h = new + z * (h - new)
                states[t, :, H * side:H * (side + 1)] = h
        return states

    def _attend(self, states: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.where(numbers.T >= 0, states @ self.weights["attention"], np.float32(-1e9))
        shares = np.exp(scores - scores.max(axis=0))
        shares /= shares.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", shares, states)
        return shares, pooled, pooled @ self.weights["output"] + self.weights["bias"]

    def log_odds(self, gates: np.ndarray, numbers: np.ndarray, block: int = 2048) -> np.ndarray:
        """Log-odds of each window; ``numbers`` has rows of ``gates``, -1 beyond the end."""
        parts = [numbers[i:i + block] for i in range(0, len(numbers), block)]
        return np.concatenate([self._attend(self._read(gates, x), x)[2] for x in parts]) if parts else np.zeros(0, np.float32)

    def gradients(self, words: Sequence[bytes], numbers: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over windows of ``words``."""
        H, w, trace = HIDDEN, self.weights, []
        codes, starts = character_runs(words)
        embedded = np.add.reduceat(w["table"][codes], starts, axis=0)
        gates = self.gates(embedded)
        states = self._read(gates, numbers, trace)
        shares, pooled, odds = self._attend(states, numbers)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        d_odds = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
        out["output"], out["bias"] = pooled.T @ d_odds, d_odds.sum(keepdims=True)
        d_pooled = d_odds[:, None] * w["output"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = shares * (d_share - (shares * d_share).sum(axis=0))
        out["attention"] = np.einsum("tb,tbh->h", d_score, states)
        d_states = shares[:, :, None] * d_pooled + d_score[:, :, None] * w["attention"]
        d_gates = np.zeros((numbers.shape[1], len(numbers), 6 * H), np.float32)
        carried = [np.zeros((len(numbers), H), np.float32) for _ in range(2)]
        for side, t, before, z, r, u_new, new in reversed(trace):
            name = ("forward", "backward")[side]
            d_h = d_states[t, :, H * side:H * (side + 1)] + carried[side]
            d_new = d_h * (1 - z) * (1 - new * new)
            d_z = d_h * (before - new) * z * (1 - z)
            d_r = d_new * u_new * r * (1 - r)
            d_u = np.hstack([d_z, d_r, d_new * r])
            d_gates[t, :, 3 * H * side:3 * H * (side + 1)] = np.hstack([d_z, d_r, d_new])
            out[name] += before.T @ d_u
            carried[side] = d_h * z + d_u @ w[name].T
        flat, rows = numbers.T.ravel(), d_gates.reshape(-1, 6 * H)
        order = np.argsort(flat, kind="stable")[int((flat < 0).sum()):]
        seen, first = np.unique(flat[order], return_index=True)
        d_words = np.zeros((len(words), 6 * H), np.float32)
        d_words[seen] = np.add.reduceat(rows[order], first, axis=0)
        out["inputs"], out["gate_bias"] = embedded.T @ d_words, d_words.sum(axis=0)
        sizes = np.diff(np.append(starts, len(codes)))
        np.add.at(out["table"], codes, np.repeat(d_words @ w["inputs"].T, sizes, axis=0))
        return out


class Adam:
    """Adaptive steps along the gradients."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.means = {k: np.zeros_like(v) for k, v in weights.items()}
        self.squares = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            m, s = self.means[k], self.squares[k]
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            scale = self.rate / (1 - 0.9**self.steps)
            self.weights[k] -= scale * m / (np.sqrt(s / (1 - 0.99**self.steps)) + 1e-7)


def _rare_buckets(vocabulary: Sequence[bytes], numbers: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Table rows met in fewer than LEAST_TEXTS texts, from which nothing general can be learnt."""
    codes, starts = character_runs(vocabulary)
    runs = np.split(codes, starts[1:])
    texts = np.zeros(BUCKETS, dtype=np.int64)
    for rows in np.split(numbers, np.flatnonzero(np.diff(owner)) + 1):
        words = np.unique(rows)
        met = [runs[k] for k in words[words >= 0]]
        if met:
            texts[np.unique(np.concatenate(met))] += 1
    return texts < LEAST_TEXTS


def train(texts: Sequence[Sequence[Sequence[bytes]]], labels: Sequence[int], steps: int = 100, batch: int = 128,
          seed: int = 1) -> WindowNetwork:
    """Learn from texts, each given by some of its windows (lists of words), with one label per text.

    Not every window of a marked text shows why it is marked. So each epoch
    learns from the window of a text that the network finds most suspicious,
    in the first epoch from a random one. At last the log-odds are shifted so
    that 0 lies between clean and marked texts, nearer to the marked ones: long
    texts have more windows than were learnt from, and so more chances.
    """
    rng = np.random.default_rng(seed)
    network = WindowNetwork(seed)
    adam = Adam(network.weights)
    windows = [w for text in texts for w in text]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    vocabulary = list(dict.fromkeys(w for window in windows for w in window)) or [b""]
    number = {w: i for i, w in enumerate(vocabulary)}
    numbers = np.full((len(windows), WINDOW), -1, dtype=np.int64)
    for row, window in enumerate(windows):
        numbers[row, :len(window)] = [number[w] for w in window]
    marked = np.asarray(labels, dtype=np.float32)
    rare = _rare_buckets(vocabulary, numbers, owner)
    while adam.steps < steps and len(windows):
        odds = network.log_odds(network.gates(network.embed(vocabulary)), numbers) if adam.steps else rng.random(len(windows))
        order = np.lexsort((odds, owner))
        chosen = rng.permutation(order[np.append(owner[order][1:] != owner[order][:-1], True)])
        for i in range(0, len(chosen), batch):
            rows = chosen[i:i + batch]
            used, local = np.unique(numbers[rows], return_inverse=True)
            local = local.reshape(len(rows), WINDOW)
            if used[0] < 0:
                used, local = used[1:], local - 1
            if len(used):
                gradients = network.gradients([vocabulary[k] for k in used], local, marked[owner[rows]])
                gradients["table"][rare] = 0
                adam.step(gradients)
    if 0 < marked.sum() < len(marked):
        odds = np.full(len(texts), -np.inf)
        np.maximum.at(odds, owner, network.log_odds(network.gates(network.embed(vocabulary)), numbers))
        clean, toxic = np.quantile(odds[marked == 0], 0.999), np.quantile(odds[marked == 1], 0.01)
        network.weights["bias"] -= clean + (toxic - clean) * (0.75 if toxic > clean else 0.5)
    return network
