"""Find the terms that best distinguish each category of a large labelled corpus, on Spark."""

from termlens.corpus import Corpus
from termlens.operators.records import Fields
from termlens.profiles import FREQUENCY, PROFILES, REPORT, STANDARD, Profile
from termlens.session import build_session

__all__ = [
    "FREQUENCY",
    "PROFILES",
    "REPORT",
    "STANDARD",
    "Corpus",
    "Fields",
    "Profile",
    "build_session",
]
