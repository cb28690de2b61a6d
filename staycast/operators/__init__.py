"""Reusable building blocks over DataFrames."""
from staycast.operators.endpoints import (
    daily_temperature,
    endpoint_matches,
    readings_by_day,
    stay_endpoints,
)
from staycast.operators.quality import (
    split_clean,
    stay_checks,
    tag_reasons,
    weather_checks,
)
from staycast.operators.topk import rank_by_count, top_k_global, top_k_ranked

__all__ = [
    "daily_temperature",
    "endpoint_matches",
    "rank_by_count",
    "readings_by_day",
    "split_clean",
    "stay_checks",
    "stay_endpoints",
    "tag_reasons",
    "top_k_global",
    "top_k_ranked",
    "weather_checks",
]
