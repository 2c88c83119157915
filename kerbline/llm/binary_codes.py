"""Binary codes for unit vectors using iterative quantisation (Gong and Lazebnik, 2011), indexed in hash tables.

Each table is keyed by a disjoint substring of the code, as in multi-index hashing (Norouzi, Punjani and Fleet, 2012).
A rotation yields one bit per dimension, so longer codes use several independently initialised rotations.
"""

from dataclasses import dataclass

import numpy as np

SKETCH_BITS = 64
MAX_KEY_BITS = 40
MAX_TABLES = 256
MAX_COMPONENTS = 128
MAX_CORES = 256
MIN_CORE_SAMPLES = 8
ROTATION_ROWS = 4096
ROTATION_STEPS = 20
NUM_PROBES = 4096
ROWS_PER_BATCH = 512

# Tolerance so that rounding errors cannot wrongly assign a vector to a core or exclude it from a core's search radius.
MARGIN = 1e-9

# Approximate cost of one additional table entry, measured in sketch comparisons.
SKETCHES_PER_ENTRY = 16


@dataclass(frozen=True)
class HammingIndex:
    """LSH index that maps a vector to one key per table and a 64-bit sketch, and stores the dense cores of the data.

    Two vectors are a candidate pair if they share a key and their sketches are within Hamming distance `radius`. All
    vectors in a core are within half the threshold angle of its centre, so any two of them match without a comparison.
    """

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: int
    core_centres: np.ndarray
    core_cosine: float
    measured_recall: float

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        return (self.projection.shape[1] - SKETCH_BITS) // self.key_bits

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each row's binary code, zero-padding or sum-folding vectors to the index dimension if needed."""
        dim = len(self.mean)
        padded = np.pad(unit_vectors, ((0, 0), (0, -unit_vectors.shape[1] % dim)))
        return (
            padded.reshape(-1, padded.shape[1] // dim, dim).sum(axis=1) - self.mean
        ) @ self.projection > 0

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's hash keys and sketch. The high bits of a key hold the table index."""
        keys, sketches = [], []
        for bits in map(
            self.bits,
            np.array_split(unit_vectors, len(unit_vectors) // ROWS_PER_BATCH + 1),
        ):
            substrings = bits[:, SKETCH_BITS:].reshape(
                len(bits), self.tables, self.key_bits
            )
            keys.append(
                substrings @ (1 << np.arange(self.key_bits))
                | np.arange(self.tables) << MAX_KEY_BITS
            )
            sketches.append(
                np.packbits(bits[:, :SKETCH_BITS], axis=1).view(np.int64).ravel()
            )
        return np.concatenate(keys), np.concatenate(sketches)

    def cores(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's assigned core (-1 if none) and a mask of the cores it must search for matches.

        By the triangle inequality, those cores are within 1.5 times the threshold angle. For each pair of cores, only
        members of the higher-indexed core search the lower-indexed one.
        """
        assigned = np.full(len(unit_vectors), -1)
        core_ids = np.arange(len(self.core_centres))
        if not len(core_ids) or unit_vectors.shape[1] != len(self.mean):
            return assigned, np.zeros((len(unit_vectors), len(core_ids)), bool)
        similarity = unit_vectors @ self.core_centres.T
        assigned = np.where(
            similarity.max(axis=1) >= self.core_cosine,
            similarity.argmax(axis=1),
            assigned,
        )
        in_radius = similarity >= np.cos(
            min(3 * np.arccos(self.core_cosine - 2 * MARGIN), np.pi)
        )
        return assigned, in_radius & (
            (assigned[:, None] < 0) | (core_ids < assigned[:, None])
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, avoiding overflow and underflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = ROTATION_STEPS
) -> np.ndarray:
    """Learn an ITQ rotation for centred points by alternating sign quantisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(steps):
        # Regularise towards the previous rotation to resolve directions that the points leave unconstrained.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_index(
    sample: np.ndarray,
    num_vectors: int,
    min_cosine: float,
    recall: float,
    seed: int = 0,
) -> HammingIndex:
    """Fit an index to a sample of unit vectors, with enough tables to reach the target `recall` on worst-case pairs.

    Recall is measured on probes: sample vectors paired with a copy rotated by exactly the threshold angle. Closer pairs
    have higher recall. Key length grows with `num_vectors` to keep random collisions per entry roughly constant.
    """
    rng = np.random.default_rng(seed)
    core_cosine = float(np.sqrt((1 + min_cosine) / 2) + MARGIN)
    core_centres, unclustered = _find_dense_cores(sample, min_cosine, core_cosine)
    # Count each core once, so that a large group of duplicates does not skew the bit distribution.
    sample = np.concatenate([unclustered, core_centres])

    mean = sample.sum(axis=0) / (len(sample) + sample.shape[1] + 32)
    centred = sample - mean
    components = np.linalg.eigh(centred.T @ centred)[1][:, -MAX_COMPONENTS:]
    points = centred @ components
    probes, perturbed = (
        (vectors - mean) @ components
        for vectors in _generate_probe_pairs(sample, min_cosine, rng)
    )
    negative_pairs = sample[rng.integers(len(sample), size=(2, NUM_PROBES))]
    negative_pairs = negative_pairs[
        :, (negative_pairs[0] * negative_pairs[1]).sum(axis=1) < min_cosine
    ]
    key_bits, min_tables = _choose_lsh_params(
        _bit_collision_probability(probes, perturbed),
        _bit_collision_probability(*(negative_pairs - mean) @ components),
        num_vectors,
        recall,
    )

    rotations = np.empty((points.shape[1], 0))
    recalled = np.zeros(NUM_PROBES, bool)
    num_tables = 0
    while num_tables < min_tables or (
        recalled.mean() < recall and num_tables < MAX_TABLES
    ):
        num_tables += 1
        end = SKETCH_BITS + num_tables * key_bits
        while rotations.shape[1] < end:
            subsample = points[
                rng.integers(len(points), size=min(ROTATION_ROWS, len(points)))
            ]
            rotations = np.hstack([rotations, learn_rotation(subsample, rng)])
        key_projection = rotations[:, end - key_bits : end]
        recalled |= (
            (probes @ key_projection > 0) == (perturbed @ key_projection > 0)
        ).all(axis=1)

    sketch_projection = rotations[:, :SKETCH_BITS]
    radius = (
        int(
            ((probes @ sketch_projection > 0) != (perturbed @ sketch_projection > 0))
            .sum(axis=1)
            .max()
        )
        + 1
    )
    projection = components @ rotations[:, : SKETCH_BITS + num_tables * key_bits]
    return HammingIndex(
        mean,
        projection,
        key_bits,
        radius,
        core_centres,
        core_cosine,
        float(recalled.mean()),
    )


def _find_dense_cores(
    sample: np.ndarray, min_cosine: float, core_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of the sample's largest dense clusters and the remaining unclustered vectors."""
    sample_f32 = sample.astype(np.float32)
    seeds = sample_f32[:NUM_PROBES]
    degree = np.concatenate(
        [
            (sample_f32 @ batch.T >= min_cosine).sum(axis=0)
            for batch in np.array_split(seeds, 16)
        ]
    )
    unassigned = np.ones(len(sample), bool)
    centres = []
    for seed in np.argsort(-degree, kind="stable"):
        if degree[seed] < MIN_CORE_SAMPLES or len(centres) == MAX_CORES:
            break
        if unassigned[seed]:
            in_cluster = unassigned & (sample @ sample[seed] >= min_cosine)
            centre = normalize_rows(sample[in_cluster].sum(axis=0, keepdims=True))[0]
            unassigned &= ~in_cluster & (sample @ centre < core_cosine)
            centres.append(centre)
    return np.reshape(centres, (-1, sample.shape[1])), sample[unassigned]


def _generate_probe_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs with similarity `cosine`, rotating half towards another sample vector and half at random."""
    probes, directions = sample[rng.integers(len(sample), size=(2, NUM_PROBES))]
    directions = directions * (np.arange(NUM_PROBES) % 2)[:, None] + 1e-6 * rng.normal(
        size=probes.shape
    )
    orthogonal = normalize_rows(
        directions - probes * (probes * directions).sum(axis=1, keepdims=True)
    )
    return probes, cosine * probes + np.sqrt(1 - cosine**2) * orthogonal


def _bit_collision_probability(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the probability that a random hyperplane hashes each pair of rows to the same bit."""
    return (
        1
        - np.arccos(
            np.clip((normalize_rows(left) * normalize_rows(right)).sum(axis=1), -1, 1)
        )
        / np.pi
    )


def _choose_lsh_params(
    p_near: np.ndarray, p_far: np.ndarray, num_vectors: int, recall: float
) -> tuple[int, int]:
    """Return the key length and table count that reach `recall` at the lowest cost in entries and random collisions."""
    candidates = [(np.inf, 1, MAX_TABLES)]
    for key_bits in range(1, MAX_KEY_BITS + 1):
        miss_rates = np.cumprod(
            np.broadcast_to(1 - p_near**key_bits, (MAX_TABLES, len(p_near))), axis=0
        ).mean(axis=1)
        if miss_rates[-1] <= 1 - recall:
            num_tables = int(np.argmax(miss_rates <= 1 - recall)) + 1
            collisions = num_vectors * (p_far**key_bits).sum() / max(len(p_far), 1)
            candidates.append(
                (num_tables * (SKETCHES_PER_ENTRY + collisions), key_bits, num_tables)
            )
    return min(candidates)[1:]
