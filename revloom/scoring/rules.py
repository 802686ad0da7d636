"""Configuration for query scoring."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Points per signal, in reporting order.
SIGNAL_WEIGHTS = {
    "no_cross_join": 20,
    "filters_on_large_tables": 20,
    "fully_qualified_names": 20,
    "table_names_match_prompt": 20,
    "no_select_star": 10,
    "execution_success": 10,
}
SIGNALS = tuple(SIGNAL_WEIGHTS)
FULL_SCORE = 100

# Names of the tables that are too large to scan without a filter.
LARGE_TABLES = (
    "OBT_SALESFORCE",
    "AGGREGATED_RECIPES_OVER_TIME_COMB",
    "AGGREGATED_CONNECTIONS_OVER_TIME_COMB",
    "QUERY_HISTORY",
    "ACCESS_HISTORY",
)

# Generic prompt words that do not describe the data. Words under four letters are never keywords.
STOP_WORDS = tuple(
    "SHOW FIND LIST GIVE SELECT WITH THAT WHICH COUNT TOTAL FROM WHERE INTO EACH ABOUT MANY HAVE".split()
)


@dataclass(frozen=True)
class ScoringRules:
    """Scoring settings. `threshold` is the minimum score for publishing, and `near_threshold` for the "near" band."""

    weights: Mapping[str, int] = field(default_factory=SIGNAL_WEIGHTS.copy)
    threshold: int = 90
    near_threshold: int = 70
    large_tables: tuple[str, ...] = LARGE_TABLES
    stop_words: tuple[str, ...] = ()
    min_keyword_percent: int = 40

    def __post_init__(self) -> None:
        if set(self.weights) != set(SIGNALS):
            raise ValueError(
                f"weights must be given for exactly these signals: {', '.join(SIGNALS)}"
            )
        if (total_weight := sum(self.weights.values())) != FULL_SCORE:
            raise ValueError(f"weights must total {FULL_SCORE}, not {total_weight}")


DEFAULT_RULES = ScoringRules()
