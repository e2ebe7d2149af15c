"""Parse feed file metadata from file names and headers."""

from __future__ import annotations

import csv
from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime

from tieout.schemas import LEDGER, NETWORK, SOURCE
from tieout.settings import Settings
from tieout.sources.filesystem import FileEntry


def parse_file_name(file_path: str, settings: Settings) -> tuple[str, date] | None:
    """Parse the side and business date from a file name. Return None for non-feed files, such as backups."""
    name = file_path.rpartition("/")[2]
    for side, template in (
        (NETWORK, settings.network_file_name),
        (LEDGER, settings.ledger_file_name),
    ):
        try:
            day = datetime.strptime(name, template).date()
        except ValueError:
            continue
        # strptime ignores case and padding, so also check that the name round-trips through the template.
        if day.strftime(template) == name and (
            settings.file_years is None or day.year in settings.file_years
        ):
            return side, day
    return None


def file_name(side: str, day: date, settings: Settings) -> str:
    """Return the expected file name for a side and business date."""
    return day.strftime(
        settings.network_file_name if side == NETWORK else settings.ledger_file_name
    )


def _parse_header(header: str, settings: Settings) -> tuple[str, ...]:
    """Return lowercase column names with aliases resolved, or an empty tuple if the header isn't valid CSV."""
    try:
        names = next(csv.reader([header.lower()]))
    except csv.Error:
        return ()
    return tuple(settings.header_aliases.get(name, name) for name in names)


@dataclass(frozen=True)
class FeedFile:
    """Metadata for the feed file of one side and business date.

    ``columns`` holds the header's column names, and ``crlf`` indicates Windows line endings. ``stored`` is the
    underlying file, or the directory containing its part files.
    """

    file_path: str
    side: str
    business_date: date
    columns: tuple[str, ...]
    crlf: bool
    stored: FileEntry | None = None

    @classmethod
    def with_header(
        cls,
        file_path: str,
        side: str,
        day: date,
        header: str,
        settings: Settings,
        entry: FileEntry | None = None,
    ) -> FeedFile:
        """Create a ``FeedFile`` from the text before the first line feed, ignoring any byte order mark."""
        columns = _parse_header(header.removeprefix("\ufeff"), settings)
        return cls(file_path, side, day, columns, header.endswith("\r"), entry)

    @property
    def missing_columns(self) -> list[str]:
        return sorted(set(SOURCE[self.side]) - set(self.columns))

    @property
    def repeated_columns(self) -> list[str]:
        counts = Counter(self.columns)
        return sorted(name for name in SOURCE[self.side] if counts[name] > 1)

    @property
    def header_ok(self) -> bool:
        """Whether each source column appears exactly once. Column order and extra columns are ignored."""
        return not self.missing_columns and not self.repeated_columns

    @property
    def positions(self) -> list[int] | None:
        """The index of each source column in the header, or None if the header is invalid."""
        return (
            [self.columns.index(name) for name in SOURCE[self.side]]
            if self.header_ok
            else None
        )
