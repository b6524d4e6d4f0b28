"""Binary vector codes learned with iterative quantisation (ITQ) and split into hash table keys.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from dataclasses import dataclass

import numpy as np

_MAX_COMPONENTS = 64
_ITERATIONS = 25
_ROWS_PER_ROTATION = 1024
_CALIBRATION_PAIRS = 4096


@dataclass(frozen=True)
class Quantiser:
    """Encodes a unit vector as a binary code made up of one key per hash table.

    Neighbours are expected to collide in at least one table and lie within Hamming distance `radius`.
    """

    centre: np.ndarray
    planes: np.ndarray  # (dimensions, tables, bits per key)
    radius: int

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys, with shape (vectors, tables)."""
        signs = np.tensordot(unit_vectors - self.centre, self.planes, 1) > 0
        return (signs @ (1 << np.arange(signs.shape[2]))).astype(np.int32)

    def retrieve(
        self, codes: np.ndarray, other_codes: np.ndarray, table_index: int
    ) -> np.ndarray:
        """Return a mask of pairs within the Hamming radius that collide in no earlier table.

        The inputs are assumed to share a key in table `table_index`.
        """
        distances = np.zeros((len(codes), len(other_codes)), np.uint16)
        already_collided = np.zeros(distances.shape, bool)
        for index, (keys, other_keys) in enumerate(zip(codes.T, other_codes.T.copy())):
            key_distances = np.bitwise_count(keys[:, None] ^ other_keys)
            distances += key_distances
            if index < table_index:
                already_collided |= key_distances == 0
        return (distances <= self.radius) & ~already_collided


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation that minimises the quantisation error of centred points."""
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray,
    key_bits: int,
    min_cosine: float,
    target_recall: float,
    seed: int,
) -> Quantiser:
    """Fit codes on half of a sample of unit vectors and calibrate the tables on the other half.

    Calibration uses synthetic neighbours at exactly `min_cosine` and adds tables until
    `target_recall` is met. If that takes too many tables, keys are shortened below `key_bits`.
    The final fallback is a zero-bit key, which puts all vectors in one bucket.
    """
    rng = np.random.default_rng(seed)
    training = sample[::2]
    held_out = sample[1::2] if len(sample) > 1 else sample
    bit_match_prob = 1 - math.acos(min_cosine) / math.pi

    def get_max_tables(bits: int) -> int:
        return 3 * math.ceil(-math.log(1 - target_recall) / bit_match_prob**bits)

    # Shrink the mean towards the origin, since small samples give an unreliable estimate.
    centre = training.sum(axis=0) / (len(training) + _MAX_COMPONENTS)
    planes = _learn_planes(training - centre, key_bits * get_max_tables(key_bits), rng)
    vectors, neighbours = _generate_neighbour_pairs(held_out, min_cosine, rng)
    bit_flips = ((vectors - centre) @ planes > 0) != (
        (neighbours - centre) @ planes > 0
    )
    # Reserve a quarter of the false-negative budget for the Hamming radius filter.
    radius_miss_rate = (1 - target_recall) / 4
    for bits in range(key_bits, 0, -1):
        key_distances = (
            bit_flips[:, : bits * get_max_tables(bits)]
            .reshape(len(bit_flips), -1, bits)
            .sum(axis=2)
        )
        cumulative_recall = np.logical_or.accumulate(key_distances == 0, axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] >= target_recall + radius_miss_rate:
            num_tables = (
                int(
                    np.searchsorted(cumulative_recall, target_recall + radius_miss_rate)
                )
                + 1
            )
            radius = math.ceil(
                np.quantile(
                    key_distances[:, :num_tables].sum(axis=1), 1 - radius_miss_rate
                )
            )
            return Quantiser(
                centre,
                planes[:, : num_tables * bits].reshape(-1, num_tables, bits),
                radius,
            )
    return Quantiser(centre, np.zeros((len(centre), 1, 0)), 0)


def _learn_planes(
    centred: np.ndarray, min_planes: int, rng: np.random.Generator
) -> np.ndarray:
    """Learn at least `min_planes` hyperplane normals from rotations of the principal components."""
    components = np.linalg.eigh(centred.T @ centred)[1][:, -_MAX_COMPONENTS:]
    # Add a little noise so the rotation is well defined along zero-variance directions.
    noise_std = 0.05 / math.sqrt(components.shape[1])
    planes = [components[:, :0]]
    for _ in range(math.ceil(min_planes / components.shape[1])):
        projected = rng.choice(centred, _ROWS_PER_ROTATION) @ components
        planes.append(
            components @ learn_rotation(rng.normal(projected, noise_std), rng)
        )
    return np.hstack(planes)


def _generate_neighbour_pairs(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample vectors and pair each with a synthetic neighbour at the given cosine similarity.

    Each neighbour is its vector rotated in a direction in which the data vary.
    """
    vectors, targets, sources = (
        rng.choice(unit_vectors, _CALIBRATION_PAIRS) for _ in range(3)
    )
    tangents = rng.normal(targets - sources, 0.1 / math.sqrt(unit_vectors.shape[1]))
    tangents -= vectors * (tangents * vectors).sum(axis=1, keepdims=True)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True).clip(min=1e-12)
    return vectors, cosine * vectors + math.sqrt(1 - cosine**2) * tangents
