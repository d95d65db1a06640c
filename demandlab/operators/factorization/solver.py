"""NumPy solver routines that each task runs on a single block of examples.

Terms are stored as matrix columns, with the weight in row 0 and the factors in the remaining rows.
A term's derivatives are stored as the loss gradient followed by the rows of the Hessian.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from demandlab.operators.blocks import (
    serialize_arrays,
    to_matrix,
    to_vector,
    deserialize_arrays,
)
from demandlab.operators.factorization.products import PaddedGroups

_MIN_CURVATURE = 0.1
_LOGISTIC_SOLVES = 3
_MAX_COMBINATIONS = 1024


class MachineSettings(NamedTuple):
    """Training hyperparameters. With ``logistic``, labels are 0 or 1 and scores are log-odds."""

    n_factors: int = 8
    learning_rate: float = 0.7
    penalty: float = 4.0
    n_passes: int = 6
    logistic: bool = False

    @property
    def penalties(self) -> np.ndarray:
        """The L2 penalties for a term's weight and each of its factors."""
        return max(self.penalty, 1e-6) * np.array([0.5] + [1.0] * self.n_factors)

    @property
    def n_solves(self) -> int:
        """The number of Newton iterations used to fit an owner's term, starting from zero."""
        return _LOGISTIC_SOLVES if self.logistic else 1


class _FieldBundle(NamedTuple):
    """Fields aggregated together, grouped by term combination. A slot of -1 means no term."""

    slots: np.ndarray
    groups: PaddedGroups


@dataclass
class _Examples:
    """A block's examples, sorted by owner.

    Examples with identical shared fields have the same ``context``: a column index into ``slots``
    and ``values``, which have one row per shared field.
    """

    owner: np.ndarray
    label: np.ndarray
    context: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @property
    def arrays(self) -> list[np.ndarray]:
        return [self.owner, self.label, self.context, self.slots, self.values]

    def where(self, mask: np.ndarray) -> Self:
        used_contexts, context = np.unique(self.context[mask], return_inverse=True)
        fields = self.slots.take(used_contexts, axis=1), self.values.take(
            used_contexts, axis=1
        )
        return _Examples(self.owner[mask], self.label[mask], np.int32(context), *fields)

    @cached_property
    def by_owner(self) -> PaddedGroups:
        return PaddedGroups(self.owner)

    @cached_property
    def is_indicator(self) -> np.ndarray:
        """A boolean mask of the indicator fields, whose values are all 0 or 1."""
        return ((self.values == 0) | (self.values == 1)).all(axis=1)

    @cached_property
    def bundles(self) -> list[_FieldBundle]:
        """Bundle indicator fields by ascending cardinality, merging up to ``_MAX_COMBINATIONS``."""
        fields = np.where(self.values, self.slots, -1)[self.is_indicator]
        bundles = []
        for slots in sorted(fields, key=lambda field: len(np.unique(field))):
            members, codes = bundles.pop() if bundles else ([], 0)
            combinations, new_codes = np.unique(
                (codes << 32) + np.int64(slots), return_inverse=True
            )
            if members and len(combinations) > _MAX_COMBINATIONS:
                bundles.append((members, codes))
                members, new_codes = [], np.unique(slots, return_inverse=True)[1]
            bundles.append(([*members, slots], new_codes))
        return [
            _FieldBundle(
                np.array(members)[:, np.unique(codes, True)[1]],
                PaddedGroups(codes[self.context]),
            )
            for members, codes in bundles
        ]


@dataclass
class Block:
    """The training and validation examples of one block.

    Slots index into ``digests``, which identifies the shared terms the block uses. ``owner``
    indexes into ``owners``. ``owner_slots`` is -1 for owners whose examples are all in this block.
    """

    digests: np.ndarray
    owners: np.ndarray
    owner_slots: np.ndarray
    train: _Examples
    valid: _Examples

    @cached_property
    def busy(self) -> _Examples:
        """The training examples of owners that span multiple blocks."""
        return self.train.where((self.owner_slots >= 0).take(self.train.owner))


def pack_block(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition as one block. Bias and numeric field digests are numbered from 0."""
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by(
        [("owner", "ascending"), ("ticket", "ascending")]
    )
    owners, first_rows, owner_indices = np.unique(to_vector(table["owner"]), True, True)
    numeric_values = to_matrix(table["numbers"]).T
    categorical_digests = to_matrix(table["digests"]).T
    field_digests = np.vstack(
        [np.indices(numeric_values.shape)[0], categorical_digests[1:]]
    )
    values = np.vstack([numeric_values, categorical_digests[1:] != 0])
    digests = np.union1d(field_digests, categorical_digests[0])
    owner_digests = categorical_digests[0, first_rows]
    owner_slots = np.where(
        owner_digests != 0, np.searchsorted(digests, owner_digests), -1
    )

    is_present = values.any(axis=1)
    slots = np.searchsorted(digests, field_digests[is_present]).astype(np.int32)
    unique_indices, context = _distinct_columns(np.vstack([slots, values[is_present]]))
    fields = slots[:, unique_indices], values[is_present][:, unique_indices]
    examples = _Examples(
        np.int32(owner_indices), to_vector(table["label"]), context, *fields
    )
    is_train = to_vector(table["is_train"])
    split_arrays = [
        array for mask in (is_train, ~is_train) for array in examples.where(mask).arrays
    ]
    payload = serialize_arrays([digests, owners, owner_slots, *split_arrays])
    block_id = table["ticket"][0]
    yield pa.record_batch(
        {"block": [block_id], "digests": [digests], "examples": [payload]}
    )


def unpack_block(payload: bytes) -> Block:
    """Deserialize a block written by :func:`pack_block`."""
    digests, owners, owner_slots, *split_arrays = deserialize_arrays(payload)
    midpoint = len(split_arrays) // 2
    train = _Examples(*split_arrays[:midpoint])
    valid = _Examples(*split_arrays[midpoint:])
    return Block(digests, owners, owner_slots, train, valid)


def newton_steps(
    terms: np.ndarray, derivatives: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Compute the regularized Newton step to subtract from each term.

    All steps are NaN if any Hessian is singular, which only happens when the fit has diverged.
    """
    hessians = derivatives[:, 1:] + penalties[..., None] * np.eye(len(terms))
    gradients = derivatives[:, 0] + penalties * terms.T
    try:
        return np.linalg.solve(hessians, gradients[..., None])[..., 0].T
    except np.linalg.LinAlgError:
        return np.full_like(terms, np.nan)


def owner_terms(
    block: Block, shared: np.ndarray, settings: MachineSettings
) -> np.ndarray:
    """Return the fitted term for each owner in the block."""
    return _solve_owner_terms(
        block, shared, _compute_shared_contribution(block.train, shared), settings
    )


def validation_errors(
    block: Block, shared: np.ndarray, settings: MachineSettings
) -> float:
    """Return the sum of squared errors on the block's validation examples."""
    valid = block.valid
    owner_params = owner_terms(block, shared, settings)
    errors = (
        _scores(valid, _compute_shared_contribution(valid, shared), owner_params)
        - valid.label
    )
    return errors @ errors


def busy_derivatives(
    block: Block, shared: np.ndarray, settings: MachineSettings
) -> np.ndarray:
    """Return this block's contribution to the normal equations of multi-block owners."""
    examples = block.busy
    totals = np.zeros((shared.shape[1], 1 + len(shared), len(shared)))
    contribution = _compute_shared_contribution(examples, shared)
    design = _apply_loss_weights(
        examples,
        contribution,
        _scores(examples, contribution, shared[:, block.owner_slots]),
        settings,
    )
    totals[block.owner_slots[examples.by_owner.names]] = examples.by_owner.products(
        design
    )
    return totals


def shared_derivatives(
    block: Block, shared: np.ndarray, settings: MachineSettings
) -> np.ndarray:
    """Compute each shared term's gradient and Hessian, with the owner terms at their optimum.

    A diagonal Hessian is not sufficient. When one user dominates a game, its factors are strongly
    correlated, and a step that treats them as independent is several times too large.
    """
    train = block.train
    contribution = _compute_shared_contribution(block.train, shared)
    owner_params = _solve_owner_terms(block, shared, contribution, settings)
    scores = _scores(train, contribution, owner_params)
    _, design = contribution
    design[:-1] += np.pad(owner_params[1:].T, [(0, 0), (2, 0)]).take(
        train.owner, axis=0
    )
    design = _apply_loss_weights(train, contribution, scores, settings)

    totals = np.zeros((shared.shape[1], 1 + len(shared), len(shared)))
    for bundle in train.bundles:
        products = bundle.groups.products(design)
        for slots in bundle.slots:
            np.add.at(totals, slots[slots >= 0], products[slots >= 0])
    # The design matrix sums all of an example's factors, so subtract each term's own contribution.
    factors = np.pad(shared[1:].T, [(0, 0), (1, 0)])
    totals -= totals[:, :, :1] * factors[:, None]
    totals[:, 1:] -= totals[:, 1:2] * factors[:, :, None]

    for slots, values in zip(
        train.slots[~train.is_indicator], train.values[~train.is_indicator]
    ):
        scale = values.take(train.context)[:, None]
        jacobian = (
            design[:-1, 1:] - design[:-1, 1:2] * scale * factors[slots[0]]
        ) * scale
        totals[slots[0]] += np.vstack(
            [design[:-1, 0] @ jacobian, jacobian.T @ jacobian]
        )
    return totals


def _distinct_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate columns, returning one index per distinct column and the inverse mapping."""
    order = np.lexsort(matrix)
    is_first = np.append(True, np.diff(matrix.take(order, axis=1)).any(axis=0))
    inverse = np.empty_like(order)
    inverse[order] = is_first.cumsum() - 1
    return order[is_first], inverse


def _compute_shared_contribution(
    examples: _Examples, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's score from shared terms and a design matrix for :class:`PaddedGroups`.

    Column 0 is reserved for the loss gradient. The remaining columns hold the inputs that are
    multiplied by the owner's term.
    """
    inputs = np.zeros((len(shared), examples.slots.shape[1]))
    inputs[0] = 1.0
    scores = np.zeros(inputs.shape[1])
    for slots, values in zip(examples.slots, examples.values):
        term = shared.take(slots, axis=1) * values
        scores += np.einsum("kn,kn->n", term, inputs)
        inputs[1:] += term[1:]
    design = np.pad(inputs.T, [(0, 1), (1, 0)]).take(
        np.append(examples.context, -1), axis=0
    )
    return scores.take(examples.context), design


def _scores(
    examples: _Examples, contribution: tuple, owner_params: np.ndarray
) -> np.ndarray:
    shared_scores, design = contribution
    return shared_scores + np.einsum(
        "nk,nk->n", owner_params.T.take(examples.owner, axis=0), design[:-1, 1:]
    )


def _apply_loss_weights(
    examples: _Examples,
    contribution: tuple,
    scores: np.ndarray,
    settings: MachineSettings,
) -> np.ndarray:
    """Fill in residuals and weight the design matrix so column products give loss derivatives."""
    _, design = contribution
    if not settings.logistic:
        design[:-1, 0] = scores - examples.label
        return design
    probability = 0.5 + 0.5 * np.tanh(scores / 2)
    curvature = np.maximum(probability * (1 - probability), _MIN_CURVATURE)
    design[:-1, 0] = (probability - examples.label) / curvature
    return design * np.append(np.sqrt(curvature), 0.0)[:, None]


def _solve_owner_terms(
    block: Block, shared: np.ndarray, contribution: tuple, settings: MachineSettings
) -> np.ndarray:
    """Fit each owner's term by ridge regression. Multi-block owners take theirs from ``shared``."""
    train = block.train
    owner_params = np.zeros((len(shared), len(block.owners)))
    train_owners = train.by_owner.names
    for iteration in range(settings.n_solves):
        scores = (
            _scores(train, contribution, owner_params) if iteration else contribution[0]
        )
        derivatives = train.by_owner.products(
            _apply_loss_weights(train, contribution, scores, settings)
        )
        owner_params[:, train_owners] -= newton_steps(
            owner_params[:, train_owners], derivatives, settings.penalties
        )
    return np.where(block.owner_slots >= 0, shared[:, block.owner_slots], owner_params)
