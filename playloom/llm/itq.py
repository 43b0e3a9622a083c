"""Iterative quantisation (ITQ; Gong and Lazebnik, 2011) of unit vectors into binary codes for multi-index hashing.

Several rotations are learned from different initialisations, and their bits are concatenated into one code. The code
is split into disjoint substrings, each the key of one hash table. Similar vectors are likely to share at least one key.
The leading keys form the vector's sketch, which filters out most dissimilar vectors using only a few bytes.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

SKETCH_BYTES = 32

_BITS_PER_ROTATION = 64
_ITERATIONS = 15
_VALIDATION_PAIRS = 8192
# Centring balances the bits but widens the angles between similar vectors. Up to this norm, it at most doubles them.
_MAX_CENTRE = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as `tables` keys of `key_bits` bits. `radius` is the largest sketch distance worth reranking."""

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int = 0

    @property
    def sketched_tables(self) -> int:
        """The number of leading keys that fit in a sketch."""
        return min(self.tables, 8 * SKETCH_BYTES // max(self.key_bits, 1))

    def keys(self, vectors: np.ndarray, tables: range | None = None) -> np.ndarray:
        """Return one row of hash keys per vector for the given range of tables (default: all)."""
        tables = range(self.tables) if tables is None else tables
        return self._as_keys(self._bits(vectors, tables), len(tables))

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return a bit-packed sketch of at most SKETCH_BYTES bytes for each vector."""
        return np.packbits(self._bits(vectors, range(self.sketched_tables)), axis=1)

    def sketched_keys(self, sketches: np.ndarray) -> np.ndarray:
        """Unpack the hash keys stored in the sketches."""
        bits = np.unpackbits(sketches, axis=1)[
            :, : self.sketched_tables * self.key_bits
        ]
        return self._as_keys(bits, self.sketched_tables)

    def retrieved(self, left: np.ndarray, right: np.ndarray, table: int) -> np.ndarray:
        """Return a mask of the key row pairs within `radius` that share no key before `table`, so each counts once.

        Given only the sketch keys, it may also include a pair found by an earlier table, but it never misses one.
        """
        key_dtype = np.min_scalar_type((1 << self.key_bits) - 1)
        distances = np.zeros((len(left), len(right)), np.uint16)
        unseen = np.ones(distances.shape, bool)
        for i, (left_keys, right_keys) in enumerate(
            zip(left.T.astype(key_dtype, "C"), right.T.astype(key_dtype, "C"))
        ):
            key_distances = np.bitwise_count(left_keys[:, None] ^ right_keys)
            if i < self.sketched_tables:
                distances += key_distances
            if i < table:
                unseen &= key_distances > 0
                if not unseen.any():
                    break
        return unseen & (distances <= self.radius)

    def _bits(self, vectors: np.ndarray, tables: range) -> np.ndarray:
        centred = normalise_rows(vectors, len(self.centre)) - self.centre
        return (
            centred
            @ self.projection[
                :, tables.start * self.key_bits : tables.stop * self.key_bits
            ]
            > 0
        )

    def _as_keys(self, bits: np.ndarray, n_keys: int) -> np.ndarray:
        return bits.reshape(len(bits), n_keys, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def fit_quantiser(
    sample: np.ndarray, threshold: float, recall: float, key_bits: int, seed: int
) -> Quantiser:
    """Fit a quantiser on the sample, using the fewest hash tables that reach the target recall at the threshold.

    Recall is measured on a held-out half of the sample, paired with synthetic neighbours at exactly the threshold.
    Closer pairs have higher recall. If the code is too short to reach the target, the keys are shortened until it does.
    """
    rng = np.random.default_rng(seed)
    train, held_out = (
        normalise_rows(half, sample.shape[1])
        for half in (sample[::2], sample[min(1, len(sample) - 1) :: 2])
    )
    mean = train.mean(axis=0)
    centre = mean * _MAX_CENTRE / max(np.linalg.norm(mean), _MAX_CENTRE)
    principal_axes = np.linalg.eigh((train - centre).T @ (train - centre))[1][
        :, -_BITS_PER_ROTATION:
    ]
    projected = (train - centre) @ principal_axes

    collision_probability = (1 - math.acos(threshold) / math.pi) ** key_bits
    code_bits = 2 * key_bits * math.ceil(-math.log1p(-recall) / collision_probability)
    rotations = [
        learn_rotation(projected, rng)
        for _ in range(math.ceil(code_bits / _BITS_PER_ROTATION))
    ]
    projection = principal_axes @ np.hstack(rotations)

    pairs = _sample_pairs_at_cosine(threshold, held_out, rng)
    while True:
        candidate = Quantiser(
            centre, projection, code_bits // max(key_bits, 1), key_bits
        )
        key_distances = np.bitwise_count(
            candidate.keys(pairs[0]) ^ candidate.keys(pairs[1])
        )
        cumulative_recall = np.logical_or.accumulate(key_distances == 0, axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] >= recall:
            trimmed = replace(
                candidate, tables=int(np.searchsorted(cumulative_recall, recall)) + 1
            )
            return replace(
                trimmed,
                radius=int(
                    key_distances[:, : trimmed.sketched_tables].sum(axis=1).max()
                ),
            )
        key_bits -= 1


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation by alternately binarising the rotated points and solving the orthogonal Procrustes problem."""
    rotation = _nearest_rotation(
        rng.standard_normal((points.shape[1], _BITS_PER_ROTATION))
    )
    for _ in range(iterations):
        rotation = _nearest_rotation(points.T @ np.sign(points @ rotation))
    return rotation


def normalise_rows(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """L2-normalise rows after resizing to `dimensions`. Short rows are zero-padded; long ones wrap and are summed."""
    scaled = vectors / _one_if_zero(np.abs(vectors).max(axis=1, keepdims=True))
    if vectors.shape[1] != dimensions:
        padded = np.pad(scaled, [(0, 0), (0, -vectors.shape[1] % dimensions)])
        scaled = padded.reshape(len(vectors), -1, dimensions).sum(axis=1)
    return scaled / _one_if_zero(np.linalg.norm(scaled, axis=1, keepdims=True))


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _sample_pairs_at_cosine(
    cosine: float, unit_vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with synthetic neighbours at the given cosine, perturbed by a mix of noise and real data."""
    dimensions = unit_vectors.shape[1]
    anchors, others = unit_vectors[
        rng.integers(len(unit_vectors), size=(2, _VALIDATION_PAIRS))
    ]
    directions = others + normalise_rows(rng.standard_normal(anchors.shape), dimensions)
    directions = normalise_rows(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True),
        dimensions,
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * directions


def _one_if_zero(norms: np.ndarray) -> np.ndarray:
    return np.where(norms > 0, norms, 1.0)
