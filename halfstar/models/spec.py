"""Specifications of additive models: `rating = mu + b_i + b_u + b_g + b_y`."""

from dataclasses import dataclass
from typing import NamedTuple

from halfstar.functions import wide

# Default lambda grid for tuning: 0, 0.25, ..., 10.
LAMBDAS = tuple(step / 4 for step in range(41))
# Regularization strength for jobs that don't tune it.
DEFAULT_LAMBDA = 5.0


class Effect(NamedTuple):
    """A model term with one coefficient, stored in `column`, for each value of `key`."""

    name: str
    key: str
    column: str

    @property
    def support(self) -> str:
        """Name of the column that holds the training row count for each key."""
        return f"n_{self.name}"


ITEM = Effect("item", "item_id", "b_i")
USER = Effect("user", "user_id", "b_u")
GENRE = Effect("genre", "genre", "b_g")
YEAR = Effect("year", "release_year", "b_y")

# Fitting order. Each effect is fitted to the residuals of the previous ones.
EFFECTS = (ITEM, USER, GENRE, YEAR)


@dataclass(frozen=True)
class Shrinkage:
    """Regularization rule that estimates an effect from a key's `n` residuals: `sum / (n + lam)`.

    With `lam` 0 this is the mean residual. A `damped` effect is `mean / (n + lam)`, which divides
    by the count twice and therefore shrinks the effect of a large group almost to zero.
    """

    lam: float = 0.0
    damped: bool = False

    def __post_init__(self):
        if not self.lam >= 0:
            raise ValueError(f"Shrinkage can't be negative: {self.lam}")

    def estimate_sql(self, residual_sum: str, n: str) -> str:
        """Return a SQL expression that estimates the effect from a residual sum and row count."""
        return shrinkage_sql(residual_sum, n, wide.double(self.lam), str(self.damped))


def shrinkage_sql(residual_sum: str, n: str, lam: str, damped: str) -> str:
    """Return the `Shrinkage` formula as SQL, with `lam` and `damped` also given as SQL."""
    return f"({residual_sum}) / IF({damped}, {n} * ({n} + {lam}), {n} + {lam})"


class ModelSpec(NamedTuple):
    """Shrinkage settings for each effect, in fitting order. None excludes the effect."""

    item: Shrinkage | None = None
    user: Shrinkage | None = None
    genre: Shrinkage | None = None
    year: Shrinkage | None = None

    @classmethod
    def plain(cls, effects: tuple[Effect, ...] = EFFECTS) -> "ModelSpec":
        """Return an unregularized spec that estimates each of `effects` as its mean residual."""
        return cls.ridge(0.0, effects)

    @classmethod
    def ridge(cls, lam: float, effects: tuple[Effect, ...] = EFFECTS) -> "ModelSpec":
        """Return a spec that applies the same ridge shrinkage to each of `effects`."""
        return cls(**{effect.name: Shrinkage(lam) for effect in effects})

    @classmethod
    def regularized(cls, lam: float) -> "ModelSpec":
        """Return the standard spec: ridge movie and user effects, damped genre and year effects."""
        damped = Shrinkage(lam, damped=True)
        return cls(Shrinkage(lam), Shrinkage(lam), damped, damped)

    @classmethod
    def item_user(cls, lam: float = DEFAULT_LAMBDA) -> "ModelSpec":
        """Return a spec with only ridge movie and user effects, which needs no catalog."""
        return cls.ridge(lam, (ITEM, USER))

    @property
    def effects(self) -> tuple[Effect, ...]:
        """The effects included in the model."""
        return tuple(effect for effect in EFFECTS if self.shrinkage(effect))

    def shrinkage(self, effect: Effect) -> Shrinkage | None:
        """Return the shrinkage for `effect`, or None if the model excludes it."""
        return getattr(self, effect.name)

    def before(self, effect: Effect) -> "ModelSpec":
        """Return the submodel whose residuals `effect` is fitted to."""
        return ModelSpec(*self[: EFFECTS.index(effect)])

    def up_to(self, effect: Effect) -> "ModelSpec":
        """Return the submodel with the effects up to and including `effect`."""
        return ModelSpec(*self[: EFFECTS.index(effect) + 1])
