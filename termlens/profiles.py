"""Cleaning profiles that define tokenization rules and which input lines are accepted."""

from __future__ import annotations

from dataclasses import dataclass

# Parse status of an input line.
OK = "ok"
EMPTY = "empty"
MISSING = "missing"
MALFORMED = "malformed"
STATUSES = (OK, EMPTY, MISSING, MALFORMED)

# Token delimiters shared by all profiles. < > ^ and | are never delimiters.
PUNCTUATION = "!\"#$%&'()*+,-./:;=?@[]_`{}~§€"
BACKSLASH = "\\"
ASCII_DIGITS = "0123456789"


def _to_regex_class(characters: str) -> str:
    """Hex-escape each character for a regex class; Java matches these twice as fast as ranges."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in characters)


# Regex character classes, without the enclosing brackets.
WHITE_SPACE = _to_regex_class("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85") + r"\p{Z}"
UNICODE_DIGITS = r"\p{Nd}"


@dataclass(frozen=True)
class Profile:
    """Configuration for cleaning reviews. Derive variants with `dataclasses.replace`.

    Attributes:
        name: Profile name used on the command line and in results.
        delimiters: Regex character class of token delimiters, without the enclosing brackets.
        min_length: Minimum term length in code points.
        fold_before_split: Lowercase the text before splitting, instead of each token afterwards.
        accepted: Line statuses that are accepted as reviews.
        skipped: Line statuses that are dropped silently. Any other status is a bad record.
        strict: Fail the job on a bad record, instead of counting and skipping it.
    """

    name: str
    delimiters: str
    min_length: int
    fold_before_split: bool
    accepted: tuple[str, ...]
    skipped: tuple[str, ...] = ()
    strict: bool = False

    @property
    def bad(self) -> tuple[str, ...]:
        """Line statuses that are reported as bad records."""
        return tuple(
            status for status in STATUSES if status not in self.accepted + self.skipped
        )


STANDARD = Profile(
    name="standard",
    delimiters=_to_regex_class(PUNCTUATION + BACKSLASH + ASCII_DIGITS) + WHITE_SPACE,
    min_length=2,
    fold_before_split=False,
    accepted=(OK,),
    skipped=(EMPTY, MISSING),
)

REPORT = Profile(
    name="report",
    delimiters=_to_regex_class(PUNCTUATION + " \t") + UNICODE_DIGITS,
    min_length=1,
    fold_before_split=True,
    accepted=(OK, EMPTY),
)

FREQUENCY = Profile(
    name="frequency",
    delimiters=_to_regex_class(PUNCTUATION + BACKSLASH + " \t") + UNICODE_DIGITS,
    min_length=1,
    fold_before_split=True,
    accepted=(OK, EMPTY),
    strict=True,
)

PROFILES = {profile.name: profile for profile in (STANDARD, REPORT, FREQUENCY)}
