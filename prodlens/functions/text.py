"""Text clean-up expressions for names, categories and Russian place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading kinds of settlement removed from locality names, longest first so that
# 'поселок городского типа' wins over 'поселок'.  Matched after ё is folded to е.
SETTLEMENT_KINDS = [
    "поселок городского типа",
    "городской поселок",
    "поселок",
    "деревня",
    "село",
    "город",
]

# Street-type words that may stand before or after a street name.
STREET_TYPES = ["улица", "проспект", "переулок", "шоссе", "бульвар", "набережная"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def squeeze_ws(c: str | Column) -> Column:
    """Trim and collapse inner white-space runs to one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def fold_yo(c: str | Column) -> Column:
    """Replace ё by е in either case."""
    return F.translate(_col(c), "ёЁ", "еЕ")


def normalize_text(c: str | Column) -> Column:
    """Trimmed, single-spaced, lower case (Unicode), ё folded to е."""
    return fold_yo(F.lower(squeeze_ws(c)))


def clean_event_name(c: str | Column) -> Column:
    """Event names compare trimmed of white space and case-insensitively."""
    return F.lower(strip_ws(c))


def clean_channel(c: str | Column) -> Column:
    """Acquisition channels compare trimmed and case-insensitively; output lower case."""
    return F.lower(strip_ws(c))


def locality(c: str | Column) -> Column:
    """Unified locality name: squeezed, ё folded, leading settlement kind removed.

    Case is kept, so 'посёлок  Мурино' and 'поселок Мурино' both become 'Мурино'.
    """
    folded = fold_yo(squeeze_ws(c))
    pattern = "^(" + "|".join(SETTLEMENT_KINDS) + ") "
    return F.regexp_replace(folded, pattern, "")


def street_of_address(c: str | Column) -> Column:
    """Street of a 'city, street, house' address, normalised; NULL with fewer than two commas.

    A street-type word at the end is moved to the front, so 'Кленовая улица' and
    'улица Кленовая' name one street.
    """
    address = _col(c)
    has_two_commas = F.size(F.split(address, ",", -1)) >= 3
    raw = F.split(address, ",", -1).getItem(1)
    street = normalize_text(raw)
    types = "|".join(STREET_TYPES)
    moved = F.regexp_replace(street, rf"^(.+) ({types})$", "$2 $1")
    return F.when(has_two_commas, moved)
