"""Custom exceptions raised by the library."""

from __future__ import annotations


class FerryError(Exception):
    """Base class for all tableferry errors."""


class RequestError(FerryError):
    """The request is invalid and should not be retried."""


class UnknownTableError(RequestError):
    """The table was not found in a store or table list."""


class NameClashError(RequestError):
    """Two tables or columns would map to the same name."""


class VerificationError(FerryError):
    """A job completed, but the data in the stores does not match."""


class LoadError(FerryError):
    """A load failed partway. ``rows_landed`` is the number of rows added to the target, or None if unknown."""

    def __init__(
        self, table: str, rows_landed: int | None, cause: BaseException
    ) -> None:
        displayed_count = "an unknown number of" if rows_landed is None else rows_landed
        super().__init__(
            f"load of {table} broke off after {displayed_count} rows: {cause}"
        )
        self.rows_landed = rows_landed
