"""Deployment-specific settings: the bank, program aliases, file names and formats."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from tieout.functions.keys import STANDARD_KEYS, MatchKeys


@dataclass(frozen=True)
class Settings:
    """Business settings for a reconciliation.

    Attributes:
        bank: The bank whose drawdown is reported, as named in the ledger.
        bins: The bank's BINs (card ranges). If None, they are looked up in the ``bank_bins`` table.
        matching_aliases: Substring replacements applied to network program names before matching.
        drawdown_aliases: Exact-match replacements applied to network program names in the drawdown.
        keys: The columns that each matching pass compares.
        stan_length: Number of trailing characters to use from the ledger's trace number (STAN).
        clock_length: Number of trailing characters in a terminal timestamp that hold the time of day.
        date_formats: Spark patterns tried in order on settlement dates, after replacing ``-`` with ``/``.
            The entry 'any' accepts every format that ``parse_timestamp`` supports.
        network_file_name: ``strftime`` template for the daily settlement file name.
        ledger_file_name: ``strftime`` template for the daily ledger extract file name.
        file_years: Years allowed in file names. If None, any year is allowed.
        header_aliases: Alternative header names for source columns, all in lower case.
        multiline_records: Whether quoted fields in landed files may contain line breaks.
    """

    bank: str = "BankA"
    bins: tuple[int, ...] | None = None
    matching_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"Beta V2": "Beta2"}
    )
    drawdown_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"Gamma Demo": "GammaDemo"}
    )
    keys: MatchKeys = STANDARD_KEYS
    stan_length: int = 6
    clock_length: int = 8
    date_formats: tuple[str, ...] = (
        "yyyy/M/d",
        "yyyy/M/d H:mm:ss",
        "M/d/yyyy",
        "M/d/yy",
    )
    network_file_name: str = "D%y%m%d.settlement.csv"
    ledger_file_name: str = "%Y_%m_%d_pin_detail.csv"
    file_years: tuple[int, ...] | None = None
    header_aliases: Mapping[str, str] = field(default_factory=dict)
    multiline_records: bool = False

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse settings from TOML keyed by attribute name. TOML has no null, so ``false`` maps to None."""
        values = _normalize_config_values(tomllib.loads(text))
        return cls(
            keys=MatchKeys(**_normalize_config_values(values.pop("keys", {}))), **values
        )


def _normalize_config_values(config: dict) -> dict:
    with_tuples = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in config.items()
    }
    return {
        name: None if value is False else value for name, value in with_tuples.items()
    }


DEFAULTS = Settings()
