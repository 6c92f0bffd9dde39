"""The target country of a corpus and the column names derived from it."""

import re
from dataclasses import dataclass
from typing import NamedTuple


class SummaryColumns(NamedTuple):
    """Names of the seven count columns in the per-batch summary, in schema order."""

    total: str
    matching: str
    outside: str
    with_text: str
    without_text: str
    local_rows: str
    other_rows: str


@dataclass(frozen=True)
class Country:
    """A target country: ``code`` is matched exactly against the data and ``label`` is used in column names."""

    code: str
    label: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.label):
            raise ValueError(
                f"label {self.label!r} must be lower-case letters, digits and underscores"
            )

    @property
    def author_flag(self) -> str:
        """Name of the 0/1 column indicating whether the author's profile location is in the country."""
        return f"is_user_{self.label}_based"

    @property
    def mention_flag(self) -> str:
        """Name of the 0/1 column indicating whether the post mentions the country."""
        return f"is_tweet_locations_inc_{self.label}"

    @property
    def counts(self) -> SummaryColumns:
        """Names of the summary count columns."""
        return SummaryColumns(
            total="total_tweets",
            matching=f"{self.label}_specific_tweets",
            outside=f"outside_{self.label}_tweets",
            with_text=f"{self.label}_specific_tweets_with_full_text",
            without_text=f"{self.label}_specific_tweets_without_full_text",
            local_rows=f"{self.label}_full_text_tweet_{self.label}_users",
            other_rows=f"{self.label}_full_text_tweet_outside_{self.label}_users",
        )


INDIA = Country("in", "india")
