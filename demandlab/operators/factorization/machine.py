"""Scoring with a factorization machine stored as a DataFrame.

The DataFrame has one row per term: ``term`` names the field, the field's column holds the value
(``user_id`` for 'user', ``device`` for 'device'), and ``weight`` and ``factors`` are the
parameters. The 'bias' row is the intercept. A numeric field has a single row, whose ``center``
and ``scale`` define its encoding. Scoring is implemented as a join, so a model can have any
number of users.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    log1p,
    signum,
    size,
    struct,
    when,
)

from demandlab.functions.numbers import finite_or_null
from demandlab.operators.joins import lookup_join
from demandlab.session import materialize

BIAS = "bias"
_NON_FIELD_COLUMNS = ("term", "weight", "factors", "center", "scale")
# Whole-stage codegen fuses chained joins into one method, and the JVM does not JIT-compile methods
# over 8,000 bytes. A lambda ends the codegen stage, so one is inserted before that limit is hit.
_FACTORS_PER_METHOD = 24
_CODEGEN_SPLIT_WEIGHT_EXPR = "transform(array(weight), same -> same)[0]"


def term_name(column: str) -> str:
    """Return the term name for a feature column."""
    return column.removesuffix("_id")


def compress_tails(column: str) -> Column:
    """Apply a signed log1p transform to compress long tails. Non-finite values become null."""
    value = finite_or_null(column)
    return signum(value) * log1p(F.abs(value))


def encode_numeric_field(column: str, center: float, scale: float) -> Column:
    """Log-transform, center and scale a numeric field. Missing values become 0 (no effect)."""
    return coalesce((compress_tails(column) - center) / scale, lit(0.0))


@dataclass(frozen=True)
class Machine:
    """A factorization machine model: a DataFrame of terms and the constants needed for scoring."""

    terms: DataFrame
    n_factors: int
    bias: float
    numeric: dict[str, Row] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_terms(cls, terms: DataFrame) -> "Machine":
        """Build a model from a DataFrame of terms. The bias is 0 if there is no bias row."""
        is_numeric = (
            col("scale").isNotNull() if "scale" in terms.columns else lit(False)
        )
        n_factors, bias, numeric_terms = terms.agg(
            F.max(size("factors")),
            F.max(when(col("term") == BIAS, col("weight"))),
            collect_list(when(is_numeric, struct("*"))),
        ).first()
        return cls(
            terms, n_factors or 1, bias or 0.0, {row.term: row for row in numeric_terms}
        )

    @property
    def categorical(self) -> list[str]:
        """The names of the categorical feature columns."""
        return [name for name in self.terms.columns if name not in _NON_FIELD_COLUMNS]

    def terms_of(self, column: str) -> DataFrame:
        """Return the value, ``weight`` and ``factors`` for each term of a categorical field."""
        in_field = (col("term") == term_name(column)) & col(column).isNotNull()
        return (
            self.tables.get(column, self.terms)
            .where(in_field)
            .select(column, "weight", "factors")
        )

    def apart_from(self, column: str) -> "Machine":
        """Materialize the other fields' terms separately from a high-cardinality ``column``.

        Spark estimates a filtered table's size from all of its files. With many users, the few game
        terms would appear too large to broadcast, forcing a shuffle of the scored rows per field.
        """
        other_terms = materialize(self.terms.where(col("term") != term_name(column)))
        return replace(
            self,
            tables={name: other_terms for name in self.categorical if name != column},
        )

    def score(self, df: DataFrame, **lookups: DataFrame) -> DataFrame:
        """Add ``score`` and ``n_terms`` columns. Values with no matching term contribute nothing.

        ``lookups`` maps field names to tables with one row per field value. A lookup table's
        columns are added in the same join as that field's terms.
        """
        combined = self.combine(df, [*self.categorical, *self.numeric], **lookups)
        return combined.withColumn("score", col("weight") + self.bias).drop(
            "weight", "factors"
        )

    def combine(
        self,
        df: DataFrame,
        columns: Sequence[str],
        partitioned_by: str | None = None,
        **lookups: DataFrame,
    ) -> DataFrame:
        """Combine the terms for ``columns`` into a single ``weight`` and ``factors`` array.

        The weight includes all pairwise interactions between these terms, so the result can replace
        them in any score. This lets a user's attributes be combined once instead of once per game.
        If ``df`` is already evenly partitioned by a column, set ``partitioned_by`` to avoid
        shuffling it again for that join.
        """
        indices = range(self.n_factors)
        passthrough_cols = [f"`{name}`" for name in df.columns]
        df = df.selectExpr(
            *passthrough_cols,
            "0 n_terms",
            "0d weight",
            *[f"0d _sum{i}" for i in indices],
        )
        interaction_expr = " + ".join(f"_sum{i} * _factor{i}" for i in indices)
        fields_per_method = max(1, _FACTORS_PER_METHOD // self.n_factors)
        for position, column in enumerate(columns, start=1):
            weight_expr = (
                "weight"
                if position % (fields_per_method + 1)
                else _CODEGEN_SPLIT_WEIGHT_EXPR
            )
            if lookup := lookups.get(column):
                passthrough_cols += [
                    f"`{name}`" for name in lookup.drop(column).columns
                ]
            df = self._with_term(
                df, column, column == partitioned_by, lookup
            ).selectExpr(
                *passthrough_cols,
                "n_terms + int(_weight is not null) n_terms",
                f"{weight_expr} + coalesce(_weight + {interaction_expr}, 0d) weight",
                *[f"_sum{i} + coalesce(_factor{i}, 0d) _sum{i}" for i in indices],
            )
        sum_cols = ", ".join(f"_sum{i}" for i in indices)
        return df.selectExpr(
            *passthrough_cols, "n_terms", "weight", f"array({sum_cols}) factors"
        )

    def _with_term(
        self, df: DataFrame, column: str, is_partitioned: bool, lookup: DataFrame | None
    ) -> DataFrame:
        if term := self.numeric.get(column):
            params = {f"_factor{i}": factor for i, factor in enumerate(term.factors)}
            params["_weight"] = term.weight
            df = df.withColumn(
                "_value", encode_numeric_field(column, term.center, term.scale)
            )
            return df.withColumns(
                {name: col("_value") * param for name, param in params.items()}
            )
        factor_exprs = [
            f"coalesce(get(factors, {i}), 0d) _factor{i}" for i in range(self.n_factors)
        ]
        terms = self.terms_of(column).selectExpr(
            column, "weight _weight", *factor_exprs
        )
        if lookup:
            terms = terms.join(lookup, column, "full")
        if is_partitioned:
            return df.join(terms, column, "left")
        return lookup_join(df, terms, [column], "left")
