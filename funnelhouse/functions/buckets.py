"""Binning of numeric values into labelled buckets."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from funnelhouse.functions.logic import case_when, literal


@dataclass(frozen=True)
class Buckets:
    """Labelled buckets defined by consecutive edges.

    A bucket includes its upper edge, or its lower edge if `right_closed` is False. `include_lowest`
    also includes the first edge. Nulls and out-of-range values get a null label.
    """

    edges: Sequence[float]
    labels: Sequence[str]
    right_closed: bool = True
    include_lowest: bool = False

    def __post_init__(self) -> None:
        if not len(set(self.labels)) == len(self.labels) == len(self.edges) - 1:
            raise ValueError("each range between two edges needs a label of its own")
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError("edges must rise strictly")

    def label(self, value: str) -> str:
        """Build a CASE expression that maps the value to its bucket label."""
        high_op = "<=" if self.right_closed else "<"
        conditions = {}
        for name, (low, high) in zip(self.labels, pairwise(self.edges), strict=True):
            low_inclusive = not self.right_closed or (
                self.include_lowest and low == self.edges[0]
            )
            low_op = ">=" if low_inclusive else ">"
            conditions[name] = (
                f"{value} {low_op} {literal(low)} AND {value} {high_op} {literal(high)}"
            )
        return case_when(conditions)
