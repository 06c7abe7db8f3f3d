"""Settings that the cleaning and loading steps take as parameters."""

from __future__ import annotations

from dataclasses import dataclass, field

# Text that a raw export uses for "no value"; such text becomes null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A")

# Order-date patterns, tried in this order; the first that parses the whole text wins.
# Month-first comes before day-first, so 01/02/2023 is 2 January.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy-M-d H:m:s",
    "yyyy-M-d'T'H:m:s",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M-d-yyyy",
    "d-M-yyyy",
    "yyyyMMdd",
    "MMM d, yyyy",
    "d MMMM yyyy",
)

# Brand spellings that title-casing breaks, restored by whole-value replacement.
PRODUCT_ALIASES = {
    "Istream": "iStream",
    "Peartv": "pearTV",
    "Iassist Line": "iAssist Line",
}


@dataclass(frozen=True)
class CleaningConfig:
    """What the cleaning run treats as missing, how it parses and what it tolerates."""

    null_tokens: tuple[str, ...] = NULL_TOKENS
    date_formats: tuple[str, ...] = DATE_FORMATS
    product_aliases: dict[str, str] = field(default_factory=lambda: dict(PRODUCT_ALIASES))
    review_default: str = "No review"
    total_tolerance: float = 0.01


@dataclass(frozen=True)
class LoadConfig:
    """Column limits of the stored star schema."""

    id_max_length: int = 20
    product_max_length: int = 100
    warehouse_max_length: int = 50
    season_max_length: int = 10
    money_limit: int = 10**8  # decimal(10,2) holds amounts below this
