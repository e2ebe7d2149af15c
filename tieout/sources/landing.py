"""Discover the two daily CSV feed files in the landing directory or its subdirectories, valid or not."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace

from tieout.feeds import FeedError
from tieout.functions.dates import date_range
from tieout.schemas import SIDES
from tieout.session import run_concurrently
from tieout.settings import DEFAULTS, Settings
from tieout.sources.filesystem import FileEntry, FileSystem
from tieout.sources.layout import FeedFile, file_name, parse_file_name

# Delivery error statuses, most severe first.
ERROR_STATUSES = ("missing", "ambiguous", "bad_header")
PART_PREFIX = "part-"

_NUMBER_WIDTH = 20


@dataclass(frozen=True)
class Delivery:
    """The files that match the expected file name for one side and business date."""

    side: str
    business_date: date
    expected_name: str
    files: tuple[FeedFile, ...]

    @property
    def fault(self) -> str | None:
        """One of ``ERROR_STATUSES``, or None if there is exactly one file and its header is valid."""
        if len(self.files) != 1:
            return "ambiguous" if self.files else "missing"
        return None if self.files[0].header_ok else "bad_header"

    @property
    def complaint(self) -> str | None:
        """An error message naming the affected files, or None if the delivery is valid."""
        paths = ", ".join(file.file_path for file in self.files)
        match self.fault:
            case "missing":
                return f"No {self.side} file {self.expected_name} has landed for {self.business_date}."
            case "ambiguous":
                return f"The {self.side} file for {self.business_date} has landed more than once: {paths}."
            case "bad_header":
                header_errors = {
                    "lacks": self.files[0].missing_columns,
                    "repeats": self.files[0].repeated_columns,
                }
                details = " and ".join(
                    f"{verb} {', '.join(names)}"
                    for verb, names in header_errors.items()
                    if names
                )
                return f"The header of {paths} {details}."
        return None

    @property
    def file(self) -> FeedFile:
        """The single valid file. Raises ``FeedError`` if it is missing, ambiguous or has an invalid header."""
        if self.fault:
            raise FeedError(self.complaint)
        return self.files[0]


class LandingFolder:
    """Discovers feed files by name under ``root`` for a date range, reading only listings and headers.

    An extract too large for one file may arrive as a directory with the same name. Its ``part-*`` files are
    read in natural sort order, and only the first has a header.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = DEFAULTS,
        first_day: date | None = None,
        last_day: date | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self._first_day = first_day
        self._last_day = last_day
        self.file_system = FileSystem(spark, root)
        if not self.file_system.exists(root):
            raise FeedError(f"The landing folder {root} doesn't exist.")
        feed_files = run_concurrently(
            spark,
            *(partial(self._open, *file_info) for file_info in self._search(root, "")),
        )
        self.files: list[FeedFile] = sorted(feed_files, key=lambda file: file.file_path)

    @property
    def names_days(self) -> bool:
        """Whether an explicit start or end date was given."""
        return bool(self._first_day or self._last_day)

    def calendar(self) -> list[date]:
        """Return every date in the range. A missing bound defaults to the earliest or latest file date."""
        dates = [
            day
            for day in (
                self._first_day,
                self._last_day,
                *(file.business_date for file in self.files),
            )
            if day
        ]
        return (
            date_range(self._first_day or min(dates), self._last_day or max(dates))
            if dates
            else []
        )

    def deliveries(self) -> list[Delivery]:
        """Return the deliveries of both sides for every date in the range."""
        return [self.delivery(side, day) for day in self.calendar() for side in SIDES]

    def delivery(self, side: str, day: date) -> Delivery:
        """Return the delivery for one side and date, which may contain zero, one or several files."""
        matching_files = tuple(
            file
            for file in self.files
            if (file.side, file.business_date) == (side, day)
        )
        return Delivery(side, day, file_name(side, day, self.settings), matching_files)

    def _search(
        self, directory: str, relative_dir: str
    ) -> Iterator[tuple[str, str, date, FileEntry]]:
        for entry in self.file_system.entries(directory):
            side_and_day = parse_file_name(entry.name, self.settings)
            if side_and_day and not self._in_range(side_and_day[1]):
                continue
            if side_and_day and any(self._parts(entry)):
                yield relative_dir + entry.name, *side_and_day, entry
            elif entry.is_folder:
                yield from self._search(entry.path, f"{relative_dir}{entry.name}/")

    def _open(self, file_path: str, side: str, day: date, entry: FileEntry) -> FeedFile:
        header = self.file_system.first_line(
            min(self._parts(entry), key=_natural_sort_key)
        )
        return FeedFile.with_header(file_path, side, day, header, self.settings, entry)

    def _in_range(self, day: date) -> bool:
        return (self._first_day or date.min) <= day <= (self._last_day or date.max)

    def _parts(self, entry: FileEntry) -> Iterable[str]:
        if not entry.is_folder:
            return [entry.path]
        return (
            part.path
            for part in self.file_system.entries(entry.path)
            if part.name.startswith(PART_PREFIX)
        )


def natural_sort_column(name: Column | str) -> Column:
    """Return a sort key that zero-pads every number, so that part-9 sorts before part-10."""
    padded = regexp_replace(name, "[0-9]+", "0" * _NUMBER_WIDTH + "$0")
    return regexp_replace(padded, f"0*([0-9]{{{_NUMBER_WIDTH},}})", "$1")


def _natural_sort_key(name: str) -> str:
    return re.sub("[0-9]+", lambda match: f"{int(match[0]):0{_NUMBER_WIDTH}}", name)
