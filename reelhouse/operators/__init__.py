"""Reusable distributed operators built from DataFrame primitives."""

from reelhouse.operators.ranking import dense_rank_within, top_dense_ranks, OrderKey
from reelhouse.operators.medians import upper_median, order_statistic

__all__ = [
    "dense_rank_within",
    "top_dense_ranks",
    "OrderKey",
    "upper_median",
    "order_statistic",
]
