"""OLAP operations over a fact: aggregate, roll-up, grouping sets, slice, dice, drill-down.

Roll-ups run on a pre-aggregated table of additive parts (see
:mod:`stardepot.functions.measures`): the fact is aggregated once at the
finest level that is needed, that small table is joined to dimension
attributes, and every coarser level is summed from it. Averages are
recomputed from sums and counts at each level, never averaged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stardepot.functions import measures as M
from stardepot.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def rollup(
    partials: DataFrame,
    hierarchy: Sequence[str],
    averaged: Sequence[str] = ("departure_delay", "arrival_delay"),
) -> DataFrame:
    """Roll additive parts up ``hierarchy`` (coarsest first) to a grand total.

    Returns ``level`` (0 = finest, len(hierarchy) = grand total), the
    hierarchy columns (null where rolled up) and the finished measures. A
    null member value is a member of its own; ``level`` tells it apart from a
    subtotal.
    """
    grouped = partials.rollup(*hierarchy).agg(*M.merge_aggs(averaged), F.grouping_id().alias("_gid"))
    grouped = grouped.withColumn("level", F.bit_count("_gid").cast("int"))
    return M.finish(grouped, ["level", *hierarchy], averaged)


def grouping_sets(
    partials: DataFrame,
    sets: Sequence[Sequence[str]],
    columns: Sequence[str],
    averaged: Sequence[str] = ("departure_delay", "arrival_delay"),
) -> DataFrame:
    """Aggregate additive parts at each grouping set; ``level`` is the set's index."""
    grouped = partials.groupingSets([list(s) for s in sets], *columns).agg(
        *M.merge_aggs(averaged), F.grouping_id().alias("_gid")
    )
    level = None
    n = len(columns)
    for i, s in enumerate(sets):
        gid = sum(1 << (n - 1 - j) for j, c in enumerate(columns) if c not in s)
        cond = F.col("_gid") == gid
        level = F.when(cond, F.lit(i)) if level is None else level.when(cond, F.lit(i))
    grouped = grouped.withColumn("level", level.cast("int"))
    return M.finish(grouped, ["level", *columns], averaged)


def slice_by(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def dice(df: DataFrame, members: Mapping[str, Sequence]) -> DataFrame:
    """Rows whose value is in the given member set for every listed column."""
    cond: Column | None = None
    for column, values in members.items():
        c = F.col(column).isin(*list(values))
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def drill_down(df: DataFrame, member: Mapping[str, object], level: Sequence[str]) -> DataFrame:
    """Group measures of the rows under ``member`` at the next ``level`` down."""
    cond: Column | None = None
    for column, value in member.items():
        c = F.col(column) == F.lit(value)
        cond = c if cond is None else cond & c
    inside = df if cond is None else df.where(cond)
    return M.group_measures(inside, level)


class Star:
    """A fact with role-playing dimensions, answering aggregate, roll-up, slice, dice and drill-down.

    ``dimensions`` maps a role name to ``(dimension, fact_key, dimension_key)``;
    one dimension table may play several roles (an airport as origin and as
    destination). Attributes are named ``"role.column"``. Every question
    first aggregates the fact into additive parts per foreign key of the
    roles it names, joins those few rows to the (broadcast) dimensions, and
    only then groups by attributes; slices and dice filter on attributes of
    that small joined table, which is exact because a key determines its
    attributes.
    """

    def __init__(self, fact: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str, str]],
                 averaged: Sequence[str] = ("departure_delay", "arrival_delay"), filters=(),
                 sizes: Mapping[str, int] | None = None):
        self.fact = fact
        self.dimensions = dict(dimensions)
        self.averaged = tuple(averaged)
        self.filters = tuple(filters)
        # Known row counts of role dimensions (saves counting them before a broadcast).
        self.sizes = dict(sizes or {})

    def _role(self, attribute: str) -> str:
        role, _, column = attribute.partition(".")
        if role not in self.dimensions or not column:
            raise ValueError(f"unknown attribute {attribute!r}; use 'role.column' with roles {sorted(self.dimensions)}")
        return role

    @staticmethod
    def _name(attribute: str) -> str:
        return attribute.replace(".", "_")

    def _placed(self, attributes: Sequence[str]) -> DataFrame:
        """Additive parts per foreign key of the roles used, joined to their attributes."""
        used = list(dict.fromkeys([self._role(a) for a in attributes] + [self._role(a) for a, _ in self.filters]))
        keys = [self.dimensions[r][1] for r in used]
        parts = self.fact.groupBy(*keys).agg(*M.partial_aggs(self.averaged))
        for role in used:
            dim, fact_key, dim_key = self.dimensions[role]
            wanted = {a.partition(".")[2] for a in list(attributes) + [a for a, _ in self.filters] if a.startswith(role + ".")}
            cols = [F.col(dim_key).alias(f"_{role}_key")] + [F.col(c).alias(f"{role}_{c}") for c in sorted(wanted)]
            side = dim.select(*cols)
            known = self.sizes.get(role)
            side = bounded_broadcast(side) if known is None else (F.broadcast(side) if known <= DEFAULT_BROADCAST_ROWS else side)
            parts = parts.join(side, parts[fact_key] == side[f"_{role}_key"], "left").drop(f"_{role}_key")
        for attribute, values in self.filters:
            parts = parts.where(F.col(self._name(attribute)).isin(*values))
        return parts

    def aggregate(self, attributes: Sequence[str]) -> DataFrame:
        """Group measures per combination of ``attributes`` (none: the grand total)."""
        names = [self._name(a) for a in attributes]
        grouped = self._placed(attributes).groupBy(*names).agg(*M.merge_aggs(self.averaged))
        return M.finish(grouped, names, self.averaged)

    def rollup(self, hierarchy: Sequence[str]) -> DataFrame:
        """Every level of ``hierarchy`` (coarsest first) down to its finest, with ``level``."""
        return rollup(self._placed(hierarchy), [self._name(a) for a in hierarchy], self.averaged)

    def slice(self, attribute: str, value) -> Star:
        return self.dice({attribute: [value]})

    def dice(self, members: Mapping[str, Sequence]) -> Star:
        return Star(self.fact, self.dimensions, self.averaged,
                    self.filters + tuple((a, tuple(v)) for a, v in members.items()), self.sizes)

    def drill_down(self, member: Mapping[str, object], level: Sequence[str]) -> DataFrame:
        """Group measures at ``level`` inside one ``member`` (attribute -> value)."""
        return self.dice({a: [v] for a, v in member.items()}).aggregate(list(member) + list(level))
