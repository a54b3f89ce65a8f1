"""Value objects for fitted models. Their size depends on k and vector width, not row count."""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from flowsieve.errors import ModelError
from flowsieve.functions.distances import COSINE, EUCLIDEAN, NearestCentreAssigner
from flowsieve.functions.draws import SEED

# Models are held in memory and sent to every task, so their size is checked when they are
# fitted or loaded. The largest allowed model takes 160 MB.
MAX_SLOTS = 100_000
MAX_CLASSES = 100_000
MAX_MODEL_ENTRIES = 20_000_000


class Slot(NamedTuple):
    """One entry of a feature vector: a numeric feature or a one-hot category indicator."""

    feature: str
    category: str | None
    std_dev: float


@dataclass(frozen=True)
class Preprocessing:
    """Fitted feature encoding that divides each slot by its standard deviation, without centring.

    Numeric features come first. Constant slots are 0, and null or unseen categories match no slot.
    An indicator slot whose category is missing keeps its position but is never set.
    """

    slots: tuple[Slot, ...]

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.slots)

    @property
    def std_devs(self) -> np.ndarray:
        """The standard deviation of each slot."""
        return np.array([slot.std_dev for slot in self.slots], dtype=float)

    def category_slots(self, feature: str) -> dict[str, int]:
        """Map each known category of a feature to its slot index."""
        return {
            slot.category: slot_no
            for slot_no, slot in enumerate(self.slots)
            if slot.feature == feature and slot.category is not None
        }

    def unscaled(self) -> "Preprocessing":
        """Return a copy with the same slots and no scaling."""
        return Preprocessing(tuple(slot._replace(std_dev=1.0) for slot in self.slots))

    def matches(self, other: "Preprocessing") -> bool:
        """Return whether the slots and scaling match, up to rounding from summation order."""
        same_slots = [slot[:2] for slot in self.slots] == [
            slot[:2] for slot in other.slots
        ]
        return same_slots and np.allclose(
            self.std_devs, other.std_devs, rtol=1e-9, atol=0
        )


@dataclass(frozen=True)
class KMeansSettings:
    """Requested k-means hyperparameters or, on a fitted model, the effective ones.

    The fit converges when no centre moves more than ``tol``. The last two fields are resolved
    during fitting: ``init_steps`` is increased if there are too few distinct centres, and
    ``n_partitions`` is derived from the row count if unset.
    """

    k: int = 23
    distance_measure: str = EUCLIDEAN
    max_iter: int = 20
    tol: float = 1e-4
    seed: int = SEED
    init_mode: str = "k-means||"
    # Spark's block solver fails when initialization finds fewer than k centres.
    solver: str = "row"
    init_steps: int = field(default=2, compare=False)
    n_partitions: int | None = field(default=None, compare=False)

    def fulfil(self, requested: "KMeansSettings") -> bool:
        """Return whether these effective settings satisfy the ``requested`` settings."""
        same_partitions = requested.n_partitions in (None, self.n_partitions)
        return (
            self == requested
            and same_partitions
            and self.init_steps >= requested.init_steps
        )

    def __post_init__(self) -> None:
        if self.distance_measure not in (EUCLIDEAN, COSINE):
            raise ModelError(
                f"The distance measure must be '{EUCLIDEAN}' or '{COSINE}', "
                f"not {self.distance_measure!r}."
            )


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Fitted cluster centres (one per array row, possibly fewer than k) and their preprocessing."""

    name: str
    settings: KMeansSettings
    preprocessing: Preprocessing
    centres: np.ndarray

    @property
    def grouping(self) -> NearestCentreAssigner:
        """The assigner that maps each row to this model's nearest centre."""
        return NearestCentreAssigner(self.centres, self.settings.distance_measure)
