"""Business rules that configure a lead pull."""

import json
from dataclasses import asdict, dataclass
from datetime import date
from pathlib import Path
from typing import Any

from leadloom.errors import InputError

BILLING_KEYS = ("billing_zip", "service_zip")
COMPANY_ORDERS = ("score", "last_seen")


@dataclass(frozen=True)
class Rules:
    """Lead selection criteria and limits. The defaults are those of the monthly run."""

    # Total monthly lead budget, and the search radius around each branch.
    budget: int = 2000
    radius_miles: float = 50.0

    # Contact and company eligibility filters.
    department: str = "Operations"
    country: str = "US"
    management_levels: tuple[str, ...] = ("manager", "director", "VP Level Exec")
    min_accuracy: int = 85
    min_revenue: int = 1_000_000

    # Campaign settings for the intent pull. Both dates are inclusive.
    topics: tuple[str, ...] = ("Commercial Pest Control", "Office Pest Control")
    strengths: tuple[str, ...] = ("A", "B")
    min_signal_score: int = 80
    signal_start: date = date(2022, 8, 21)
    signal_end: date = date(2022, 10, 31)
    signals_per_request: int = 250

    # Minimum token-set similarity scores (0 to 100) for a fuzzy match.
    title_threshold: int = 75
    address_threshold: int = 75

    # The matchback removes contacts at customer and prospect addresses. ``billing_key`` names the
    # ZIP column used as the join key for a customer's billing address.
    matchback: bool = True
    check_billing: bool = True
    billing_key: str = "billing_zip"

    # Contact selected per company: highest title score ("score") or last listed ("last_seen").
    company_order: str = "score"
    honour_contacts_per_site: bool = False
    screen_consent: bool = False

    # Pagination limits of the vendor's search API. These apply only to the paged pull.
    page_size: int = 50
    company_page_size: int = 20
    max_pages: int = 30

    def __post_init__(self) -> None:
        for name in ("budget", "radius_miles"):
            if getattr(self, name) < 0:
                raise InputError(f"{name} must not be negative")
        for name in (
            "signals_per_request",
            "page_size",
            "company_page_size",
            "max_pages",
        ):
            if getattr(self, name) < 1:
                raise InputError(f"{name} must be at least 1")
        for name in ("title_threshold", "address_threshold"):
            if not 0 <= getattr(self, name) <= 100:
                raise InputError(f"{name} must lie between 0 and 100")
        if self.billing_key not in BILLING_KEYS:
            raise InputError(f"billing_key must be one of {BILLING_KEYS}")
        if self.company_order not in COMPANY_ORDERS:
            raise InputError(f"company_order must be one of {COMPANY_ORDERS}")
        if self.signal_start > self.signal_end:
            raise InputError("signal_start must not be after signal_end")


DEFAULT_RULES = Rules()

# Legacy selection rules, kept so that earlier monthly runs can be reproduced.
LEGACY_RULES = Rules(
    company_order="last_seen", billing_key="service_zip", signals_per_request=50
)


def read_rules(path: str) -> Rules:
    """Load rules from a local JSON file, with defaults for missing keys. Dates are yyyy-MM-dd."""
    try:
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        if not isinstance(settings, dict):
            raise InputError("the rules must be one JSON object")
        return Rules(
            **{name: _parse_setting(name, value) for name, value in settings.items()}
        )
    except (OSError, ValueError) as error:
        raise InputError(f"{path}: {error}") from error


def _parse_setting(name: str, value: Any) -> Any:
    match asdict(DEFAULT_RULES).get(name), value:
        case None, _:
            raise InputError(f"there is no rule {name}")
        case date(), str():
            return date.fromisoformat(value)
        case tuple(), list():
            return tuple(value)
        case float(), int():
            return float(value)
        case default, _ if type(default) is type(value):
            return value
    raise InputError(f"{name} cannot be {value!r}")
