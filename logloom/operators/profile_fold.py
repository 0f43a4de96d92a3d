"""The demographic profile fold.

A subscriber's profile is two probability vectors: gender (male, female) and
five age bands.  Starting from the prior, each app the subscriber used is
applied in turn with its weight vector ``w`` and the subscriber's summed
usage time ``t`` on it::

    d   = sum(p) + sum(w) * t
    p_i = (p_i + w_i * t) / d          (p unchanged when d == 0)

separately for gender and for age.  The step does not commute, so apps are
applied in a fixed order (app id text descending) with ``aggregate`` over a
sorted array; it is not a weighted average.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GENDER = ("male", "female")
AGES = ("age1", "age2", "age3", "age4", "age5")
PROFILE_VALUES = GENDER + AGES

#: Starting point for a subscriber without a stored profile.
DEFAULT_PRIOR = {"male": 0.5, "female": 0.5, "age1": 0.2, "age2": 0.2,
                 "age3": 0.2, "age4": 0.2, "age5": 0.2}


def _sum(terms: list[str]) -> str:
    return "(" + " + ".join(terms) + ")" if len(terms) > 1 else terms[0]


def _apply(names: tuple[str, ...]) -> list[str]:
    d = f"({_sum([f'acc.{n}' for n in names])} + {_sum([f'a.{n}' for n in names])} * a.t)"
    return [f"'{n}', CASE WHEN {d} <> 0 THEN (acc.{n} + a.{n} * a.t) / {d} ELSE acc.{n} END"
            for n in names]


def fold_profile_sql(prior: str, apps: str) -> str:
    """SQL text folding the array ``apps`` (structs ``t`` plus the seven weights) into ``prior``.

    ``prior`` is a struct of the seven values; the result has the same shape.
    A null ``apps`` leaves the prior as it is.  Sums add left to right, as
    the step is defined.  The expression is SQL text so it reaches the JVM in
    one call.
    """
    step = "named_struct(" + ", ".join(_apply(GENDER) + _apply(AGES)) + ")"
    return (f"CASE WHEN {apps} IS NULL THEN {prior} "
            f"ELSE aggregate({apps}, {prior}, (acc, a) -> {step}) END")


def default_prior_sql() -> str:
    """SQL text of the default prior struct."""
    return "named_struct(" + ", ".join(
        f"'{n}', {DEFAULT_PRIOR[n]!r}D" for n in PROFILE_VALUES) + ")"


def fold_profile(prior: str, apps: str) -> Column:
    """Column folding array column ``apps`` into struct column ``prior`` (null: default)."""
    return F.expr(fold_profile_sql(f"coalesce(`{prior}`, {default_prior_sql()})", f"`{apps}`"))
