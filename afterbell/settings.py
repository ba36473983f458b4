"""Job configuration: paths, dates and report options."""

import tomllib
from dataclasses import dataclass, replace
from datetime import date, datetime
from enum import StrEnum
from typing import Self

# Defaults for the built-in queries when the caller passes no dates.
DEFAULT_EARLIER_DATE = date(2020, 8, 5)
DEFAULT_REPORT_DATE = date(2020, 8, 6)
DEFAULT_CUTOFF = datetime(2020, 8, 7, 12)
DEFAULT_HOLDOUT_DATE = date(2020, 8, 3)

_PATH_KEYS = ("landing", "staging", "trades", "quotes", "report", "status")
_REQUIRED_KEYS = ("root", "earlier_date")
_OPTIONAL_KEYS = ("base_price", "keep_unmatched")


class BasePrice(StrEnum):
    """Which trade on the earlier date the report uses as the baseline for price movement."""

    FIRST = "first"
    CLOSING = "closing"


@dataclass(frozen=True)
class Settings:
    """Input and output paths and report options for the jobs. Paths may use any URI scheme the session supports."""

    landing: str
    staging: str
    trades: str
    quotes: str
    report: str
    status: str
    earlier_date: date
    base_price: BasePrice = BasePrice.FIRST
    # Whether the report keeps quotes whose series did not trade on the earlier date.
    keep_unmatched: bool = False

    @classmethod
    def under(
        cls, root: str, earlier_date: date = DEFAULT_EARLIER_DATE, **path_overrides: str
    ) -> Self:
        """Create settings with every path under `root`, except those given in `path_overrides`."""
        default_paths = {name: f"{root.rstrip('/')}/{name}" for name in _PATH_KEYS}
        return cls(**(default_paths | path_overrides), earlier_date=earlier_date)

    @classmethod
    def from_toml(cls, path: str) -> Self:
        """Load `root`, `earlier_date`, the report options and an optional `[folders]` table from a TOML file."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        path_overrides = config.pop("folders", {})
        if missing_keys := set(_REQUIRED_KEYS) - config.keys():
            raise ValueError(f"{path} does not set {', '.join(sorted(missing_keys))}")
        if unknown_keys := (config.keys() - {*_REQUIRED_KEYS, *_OPTIONAL_KEYS}) | (
            path_overrides.keys() - set(_PATH_KEYS)
        ):
            raise ValueError(
                f"{path} has unknown settings: {', '.join(sorted(unknown_keys))}"
            )
        settings = cls.under(
            config["root"],
            date.fromisoformat(str(config["earlier_date"])),
            **path_overrides,
        )
        return replace(
            settings,
            base_price=BasePrice(config.get("base_price", settings.base_price)),
            keep_unmatched=config.get("keep_unmatched", settings.keep_unmatched),
        )
