"""Inverted multi-index (Babenko and Lempitsky, 2012): product quantization over the two halves of unit vectors."""

from dataclasses import dataclass, replace

import numpy as np

from meterlake.llm.batches import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_ROWS = 512
_CALIBRATION_PAIRS = 4000

# Number of codebook training vectors per vector held out for margin calibration.
TRAIN_HOLDOUT_RATIO = 4

# Lloyd's algorithm stops once an iteration reduces the error by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.002


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, without overflow. Zero rows stay zero."""
    tiny = np.finfo(float).smallest_subnormal
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True).astype(float), tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1.0)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect centroid comparisons."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _k_means(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.choice(len(points), min(size, len(points)), replace=False)]
    blocks = np.array_split(points, -(-len(points) // _BLOCK_ROWS))
    error = np.inf
    while True:
        assignments = np.concatenate(
            [_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        previous_error = error
        error = ((points - centroids[assignments]) ** 2).sum()
        if error >= (1 - _CONVERGENCE_TOLERANCE) * previous_error:
            return centroids
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)


def _drop_near_duplicates(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Drop rows whose cosine similarity to an earlier row is at least ``threshold``.

    Centroids inside a cluster of near-duplicates would only add cells to probe.
    """
    sample_f32 = sample.astype(np.float32)
    keep_masks = []
    for start in range(0, len(sample_f32), _BLOCK_ROWS):
        end = start + _BLOCK_ROWS
        keep_masks.append(
            ~np.tril(
                sample_f32[start:end] @ sample_f32[:end].T >= threshold, start - 1
            ).any(axis=1)
        )
    return sample[np.concatenate(keep_masks)]


@dataclass(frozen=True)
class MultiIndex:
    """Two independent codebooks. A query probes every cell at most ``margin`` farther away than its nearest cell."""

    first: np.ndarray
    second: np.ndarray
    margin: float = 0.0

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.first.shape[1] + self.second.shape[1]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        size: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> "MultiIndex":
        """Train codebooks of up to ``size`` centroids on unit vectors, and calibrate the margin to reach ``recall``.

        Calibration uses worst-case pairs: each sample vector is paired with a copy of itself, rotated towards another
        sample vector until their cosine similarity is exactly ``threshold``. Centroids are closer to their training
        vectors than to unseen ones, so the margin must also reach the target recall on a holdout set.
        """
        rng = np.random.default_rng(seed)
        sample = _drop_near_duplicates(sample, threshold)
        half = sample.shape[1] // 2
        holdout, train = np.split(
            rng.permutation(sample), [len(sample) // (TRAIN_HOLDOUT_RATIO + 1)]
        )
        index = cls(
            _k_means(train[:, :half], size, rng), _k_means(train[:, half:], size, rng)
        )
        margins = [
            index._margin_for(split, threshold, recall, rng)
            for split in (holdout, train)
            if len(split)
        ]
        return replace(index, margin=max(margins))

    def _margin_for(
        self,
        sample: np.ndarray,
        threshold: float,
        recall: float,
        rng: np.random.Generator,
    ) -> float:
        queries, directions = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        ]
        directions = directions + 1e-6 * rng.standard_normal(directions.shape)
        orthogonal = normalize_rows(
            directions - queries * (queries * directions).sum(axis=1, keepdims=True)
        )
        rotated = threshold * queries + np.sqrt(1 - threshold**2) * orthogonal
        # A pair is found if either vector probes the other's cell.
        required_margins = np.minimum(
            self._margin_to_reach(queries, rotated),
            self._margin_to_reach(rotated, queries),
        )
        return float(np.quantile(required_margins, recall, method="higher"))

    def _excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, return the squared distance to every centroid minus that to the nearest centroid."""
        half = self.first.shape[1]
        distances = _distances(vectors[:, :half], self.first), _distances(
            vectors[:, half:], self.second
        )
        return [dist - dist.min(axis=1, keepdims=True) for dist in distances]

    def _margin_to_reach(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        rows = np.arange(len(queries))
        halves = zip(self._excess(queries), self._excess(targets), strict=True)
        return sum(
            query_excess[rows, target_excess.argmin(axis=1)]
            for query_excess, target_excess in halves
        )

    def traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probed cell ids, concatenated by vector with its own cell first, and the count per vector.

        This is the multi-sequence algorithm, vectorized over all queries. With both codebooks sorted by distance, the
        next nearest cell is always the first unvisited cell in some row of the grid, so only that frontier is compared.
        """
        excess = self._excess(vectors)
        row_codes, column_codes = orders = [
            dist.argsort(axis=1, kind="stable") for dist in excess
        ]
        rows, columns = [
            np.take_along_axis(dist, order, axis=1)
            for dist, order in zip(excess, orders, strict=True)
        ]
        columns = np.pad(columns, [(0, 0), (0, 1)], constant_values=np.inf)
        next_column = np.zeros(rows.shape, np.int64)
        active = np.arange(len(vectors))
        query_ids, cells = [], []
        while len(active):
            frontier_size = len(cells) + 1
            frontier = (
                rows[active, :frontier_size]
                + columns[active[:, None], next_column[active, :frontier_size]]
            )
            within_margin = frontier.min(axis=1) <= self.margin
            active = active[within_margin]
            row = frontier[within_margin].argmin(axis=1)
            query_ids.append(active)
            cells.append(
                row_codes[active, row] * len(self.second)
                + column_codes[active, next_column[active, row]]
            )
            next_column[active, row] += 1
        query_ids = np.concatenate(query_ids)
        return np.concatenate(cells)[query_ids.argsort(kind="stable")], np.bincount(
            query_ids
        )
