"""Distributed factorization machine training for any number of users and items.

MLlib keeps all model parameters in one broadcast vector, which grows with the user count. Here the
examples are shuffled once, so that each regular user's rows land in one block. In every pass, a
task solves for its users' terms locally and returns only the loss derivatives for the shared terms
(games, devices and attributes), which are updated with a damped Newton step. Hot users, with too
many rows for one block, are spread across all blocks and get the same solution from their summed
normal equations. Each pass trains several hyperparameter settings at once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    stddev_pop,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from demandlab.operators.blocks import from_matrix, to_matrix, to_vector
from demandlab.operators.factorization import solver
from demandlab.operators.factorization.machine import (
    BIAS,
    compress_tails,
    encode_numeric_field,
    term_name,
)
from demandlab.operators.factorization.sharing import BroadcastTerms, JoinedTerms
from demandlab.operators.factorization.solver import Block, MachineSettings
from demandlab.operators.joins import lookup_join
from demandlab.session import (
    checkpoint,
    create_local_df,
    materialize,
    compute_num_partitions,
)

BLOCK_ROWS = 200_000
HOT_OWNER_ROWS = 10_000
MAX_BROADCAST_CELLS = 1 << 22
_MOMENTUM = 0.5
_INITIAL_RANGE = 0.17
# A shared term's factor penalty grows by its base value per this many examples. With a fixed
# penalty, more users would inflate the game factors until user regularization had no effect.
_EXAMPLES_PER_PENALTY = 150
# A term's state vector starts with this metadata, then each model's parameters and velocities.
_N_TRAIN, _DAMPING, _IS_BIAS, _IS_OWNER, _N_FACTS = range(5)

SharedTerms = BroadcastTerms | JoinedTerms


class _ModelSpec(NamedTuple):
    """A model's hyperparameters and its offset in each term's state vector."""

    settings: MachineSettings
    start: int

    @property
    def width(self) -> int:
        return 1 + self.settings.n_factors

    @property
    def n_derivatives(self) -> int:
        return self.width * (1 + self.width)

    @property
    def parameters(self) -> slice:
        return slice(self.start, self.start + self.width)

    @property
    def velocities(self) -> slice:
        return slice(self.start + self.width, self.start + 2 * self.width)


class FittedModel(NamedTuple):
    """A trained model's spec and the shared terms of all models in its training run."""

    model: _ModelSpec
    shared: SharedTerms

    @property
    def has_diverged(self) -> bool:
        """Whether training diverged, leaving non-finite parameters."""
        return not self.shared.are_finite(self.model.parameters)


class MachineTrainer:
    """Factorization machine trainer that partitions examples into blocks reused across fits.

    ``examples`` contains a unique ``key``, ``label``, ``is_train`` and the feature columns; it is
    read more than once. The first ``categorical`` column is the owner (such as the user) and must
    be an integer; the second is the item. Each distinct value gets its own term, learned from
    training rows only. ``hot_owner_rows`` and ``max_broadcast_cells`` only affect the execution
    strategy.
    """

    def __init__(
        self,
        examples: DataFrame,
        key: str,
        categorical: Sequence[str],
        numeric: Sequence[str] = (),
        hot_owner_rows: int = HOT_OWNER_ROWS,
        max_broadcast_cells: int = MAX_BROADCAST_CELLS,
    ):
        self._spark = examples.sparkSession
        self._max_broadcast_cells = max_broadcast_cells
        self._categorical = list(categorical)
        self._owner = categorical[0]
        label = when(col("is_train"), col("label"))
        numeric_cols = [when(col("is_train"), compress_tails(name)) for name in numeric]
        n_rows, self.train_mean, *moments = examples.agg(
            count("*"),
            avg(label),
            *[struct(avg(x), stddev_pop(x)) for x in numeric_cols],
        ).first()
        self._scaling = {
            name: (mean or 0.0, 2 * (sd or 1.0))
            for name, (mean, sd) in zip(numeric, moments)
        }

        self._values = materialize(self._shared_values(examples, hot_owner_rows))
        self._n_terms, self._n_busy = self._values.agg(
            count("*"), count(self._owner)
        ).first()
        self._n_blocks = compute_num_partitions(self._spark, n_rows, BLOCK_ROWS)
        self._blocks = checkpoint(self._pack(examples, key))

    def fit(
        self, candidates: Sequence[MachineSettings], seed: int = 42
    ) -> list[FittedModel]:
        """Train the shared terms for each candidate's settings. A diverged model contains NaN."""
        for settings in candidates:
            if (
                settings.n_factors < 1
                or settings.learning_rate <= 0
                or settings.penalty < 0
            ):
                raise ValueError(f"Settings out of range: {settings}")
        offsets = accumulate(
            (2 + 2 * c.n_factors for c in candidates), initial=_N_FACTS
        )
        models = list(map(_ModelSpec, candidates, offsets))
        shared = self._settle_busy_owners(self._start(models, seed), models)
        for iteration in range(max(settings.n_passes for settings in candidates)):
            active = [model for model in models if iteration < model.settings.n_passes]
            shared = _run_training_pass(
                shared,
                active,
                _wrap_solver_function(solver.shared_derivatives),
                _update_shared_terms,
            )
            shared = self._settle_busy_owners(shared, active)
        return [FittedModel(model, shared) for model in models]

    def validation_rmse(self, fits: Sequence[FittedModel]) -> list[float | None]:
        """Return the validation RMSE of each model from one ``fit`` call; None if it diverged."""
        models = [fit.model for fit in fits]
        error_fn = _wrap_solver_function(solver.validation_errors)

        def evaluate_block(block: Block, states: np.ndarray) -> pa.RecordBatch:
            squared_errors = [error_fn(block, states, model) for model in models]
            return pa.record_batch(
                {"n": [len(block.valid.label)], "squares": [squared_errors]}
            )

        errors = fits[0].shared.per_block(
            evaluate_block, "n bigint, squares array<double>"
        )
        sums = [F.sum(col("squares")[index]) for index in range(len(fits))]
        n, *squared_errors = errors.agg(F.sum("n"), *sums).first()
        return [
            (sse / n) ** 0.5 if n and np.isfinite(sse) else None
            for sse in squared_errors
        ]

    def terms(self, fit: FittedModel) -> DataFrame:
        """Return the full parameter table that :class:`Machine` uses for scoring."""
        owner = self._owner
        model = fit.model
        solve = _wrap_solver_function(solver.owner_terms)

        def solve_block(block: Block, states: np.ndarray) -> pa.RecordBatch:
            local_owners = np.setdiff1d(
                block.train.owner, np.flatnonzero(block.owner_slots >= 0)
            )
            owner_params = solve(block, states, model)[:, local_owners]
            param_cols = {
                "weight": owner_params[0],
                "factors": from_matrix(owner_params[1:].T),
            }
            return pa.record_batch({owner: block.owners[local_owners], **param_cols})

        schema = f"{owner} bigint, weight double, factors array<double>"
        owner_terms = fit.shared.per_block(solve_block, schema).withColumn(
            "term", lit(term_name(owner))
        )
        weight = col("state")[model.start].alias("weight")
        factors = F.slice("state", model.start + 2, model.width - 1).alias("factors")
        return (
            self._values.where(~col("n_train").eqNullSafe(0))
            .join(fit.shared.table, "digest")
            .select("term", *self._categorical, weight, factors, "center", "scale")
            .unionByName(owner_terms, allowMissingColumns=True)
        )

    def _shared_values(self, examples: DataFrame, hot_owner_rows: int) -> DataFrame:
        """List the shared terms: bias, numeric features and all categories but regular owners."""
        fields = self._categorical
        scalings = enumerate({BIAS: (None, None), **self._scaling}.items())
        fixed_terms = [(digest, name, *scaling) for digest, (name, scaling) in scalings]
        schema = "digest bigint, term string, center double, scale double"
        term = coalesce(*[when(col(c).isNotNull(), term_name(c)) for c in fields])
        return (
            examples.groupingSets([[name] for name in fields], *fields)
            .agg(count("*").alias("n_rows"), count_if("is_train").alias("n_train"))
            .dropna(how="all", subset=fields)
            .where(col(self._owner).isNull() | (col("n_rows") > hot_owner_rows))
            .withColumns({"term": term, "digest": coalesce(*map(_hash_term, fields))})
            .unionByName(
                create_local_df(self._spark, fixed_terms, schema),
                allowMissingColumns=True,
            )
        )

    def _pack(self, examples: DataFrame, key: str) -> DataFrame:
        def pack_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return solver.pack_block(list(batches))

        hot_owners = self._values.select(
            self._owner, col("digest").alias("_busy")
        ).dropna()
        term_hashes = [col("_busy"), *map(_hash_term, self._categorical[1:])]
        numeric_cols = [
            encode_numeric_field(name, *scaling)
            for name, scaling in self._scaling.items()
        ]
        encoded = lookup_join(examples, hot_owners, [self._owner], "left").select(
            col(self._owner).cast("bigint").alias("owner"),
            xxhash64(key).alias("ticket"),
            col("label").cast("double"),
            "is_train",
            array(*map(zeroifnull, term_hashes)).alias("digests"),
            array(lit(1.0), *numeric_cols).alias("numbers"),
        )
        partition_key = when(col("digests")[0] == 0, col("owner")).otherwise(
            col("ticket")
        )
        schema = "block bigint, digests array<bigint>, examples binary"
        return encoded.repartition(self._n_blocks, partition_key).mapInArrow(
            pack_partition, schema
        )

    def _start(self, models: Sequence[_ModelSpec], seed: int) -> SharedTerms:
        """Initialize shared terms: bias from the label mean, item factors from seeded hashes."""
        is_owner, is_item = (
            col("term") == term_name(name) for name in self._categorical[:2]
        )
        is_bias = col("digest") == 0
        mean = self.train_mean or 0.0
        base_rate = np.clip(mean, 0.001, 0.999)
        # All non-item features shift the same mean, so split one step between them.
        damping = 1 / (len(self._categorical) + len(self._scaling))
        state = [
            col("n_train"),
            when(is_item, 1.0).when(~is_owner, damping),
            is_bias,
            is_owner,
        ]
        for settings, _ in models:
            bias = (
                float(np.log(base_rate / (1 - base_rate)))
                if settings.logistic
                else mean
            )
            draws = (
                xxhash64("digest", lit(seed), lit(k)) for k in range(settings.n_factors)
            )
            factors = [when(is_item, draw * (_INITIAL_RANGE / 2**63)) for draw in draws]
            state += [
                when(is_bias, bias),
                *factors,
                *[lit(0.0)] * (1 + settings.n_factors),
            ]
        state_vector = array(*[zeroifnull(value.cast("double")) for value in state])
        state_df = self._values.select("digest", state_vector.alias("state"))

        n_cells = self._n_terms * sum(model.n_derivatives for model in models)
        if n_cells <= self._max_broadcast_cells:
            digests, states = state_df.toArrow().sort_by("digest").columns
            return BroadcastTerms(self._blocks, to_vector(digests), to_matrix(states))
        block_terms = materialize(
            self._blocks.select("block", explode("digests").alias("digest"))
        )
        return JoinedTerms(
            self._blocks,
            self._n_blocks,
            block_terms,
            materialize(state_df),
            self._n_terms,
        )

    def _settle_busy_owners(
        self, shared: SharedTerms, models: Sequence[_ModelSpec]
    ) -> SharedTerms:
        """Solve hot owners with the same Newton steps as block-local owners, one pass per step."""
        n_solves = (
            max(model.settings.n_solves for model in models) if self._n_busy else 0
        )
        for iteration in range(n_solves):
            active = [model for model in models if iteration < model.settings.n_solves]
            derivative_fn, update_fn = (
                partial(fn, iteration == 0)
                for fn in (_compute_hot_owner_derivatives, _update_hot_owner_terms)
            )
            shared = _run_training_pass(shared, active, derivative_fn, update_fn)
        return shared


def _run_training_pass(
    shared: SharedTerms,
    models: Sequence[_ModelSpec],
    derivative_fn: Callable,
    update_fn: Callable,
) -> SharedTerms:
    """Sum each model's derivatives across blocks and update the states with ``update_fn``."""
    end_offsets = list(accumulate(model.n_derivatives for model in models))

    def compute_derivatives(block: Block, states: np.ndarray) -> np.ndarray:
        return np.hstack(
            [derivative_fn(block, states, m).reshape(len(states), -1) for m in models]
        )

    def apply_updates(states: np.ndarray, totals: np.ndarray) -> np.ndarray:
        states = states.copy()
        with np.errstate(all="ignore"):
            for model, derivatives in zip(models, np.hsplit(totals, end_offsets)):
                update_fn(
                    states, derivatives.reshape(len(states), -1, model.width), model
                )
        return states

    return shared.updated(compute_derivatives, end_offsets[-1], apply_updates)


def _wrap_solver_function(solver_fn: Callable) -> Callable:
    """Adapt a solver function to read one model's parameters from the multi-model states."""

    def wrapper(block: Block, states: np.ndarray, model: _ModelSpec):
        with np.errstate(all="ignore"):
            return solver_fn(
                block, states[:, model.parameters].T.copy(), model.settings
            )

    return wrapper


def _update_shared_terms(
    states: np.ndarray, derivatives: np.ndarray, model: _ModelSpec
) -> None:
    """Apply a damped Newton step with momentum, in place. The bias has no penalty or factors."""
    penalties = np.tile(model.settings.penalties, (len(states), 1))
    penalties[:, 1:] *= 1 + states[:, [_N_TRAIN]] / _EXAMPLES_PER_PENALTY
    steps = solver.newton_steps(states[:, model.parameters].T, derivatives, penalties).T
    for bias_index in np.flatnonzero(states[:, _IS_BIAS]):
        gradient, hessian = derivatives[bias_index, :2, 0]
        steps[bias_index], steps[bias_index, 0] = 0.0, gradient / (hessian or 1.0)
    states[:, model.velocities] *= _MOMENTUM
    states[:, model.velocities] -= (
        model.settings.learning_rate * states[:, [_DAMPING]] * steps
    )
    states[:, model.parameters] += states[:, model.velocities]


def _compute_hot_owner_derivatives(
    from_zero: bool, block: Block, states: np.ndarray, model: _ModelSpec
) -> np.ndarray:
    states = np.where(from_zero * states[:, [_IS_OWNER]], 0.0, states)
    return _wrap_solver_function(solver.busy_derivatives)(block, states, model)


def _update_hot_owner_terms(
    from_zero: bool, states: np.ndarray, derivatives: np.ndarray, model: _ModelSpec
) -> None:
    is_owner = states[:, _IS_OWNER] > 0
    owner_params = np.where(from_zero, 0.0, states[is_owner, model.parameters]).T
    steps = solver.newton_steps(
        owner_params, derivatives[is_owner], model.settings.penalties
    )
    states[is_owner, model.parameters] = (owner_params - steps).T


def _hash_term(column: str) -> Column:
    """Hash a value to a 64-bit term ID, so that long strings never reach the training tasks."""
    return when(col(column).isNotNull(), xxhash64(lit(column), column))
