"""Canonical franchise codes, names and ids as native map lookups.

Feeds spell a team many ways: lower case, padded, an old code of a franchise
that moved, an alternative short code, a full "City Mascot" name or just the
city.  All of them resolve through literal ``MapType`` expressions, so the
lookup searches a short list inside whole-stage codegen and needs no join or
broadcast at all.  Anything that does not resolve becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sportsframe.functions.literals import literal_map

# The 32 canonical franchise codes, in the league's listing order.
TEAM_CODES = [
    "AMB", "BRP", "CHB", "DUN", "EWK", "FAL", "GLR", "HBY", "IRV", "JUF", "KPT", "LOW",
    "MIL", "NTH", "OAK", "PNC", "QHL", "RDW", "STB", "THB", "UPV", "WMR", "YAR", "ZPC",
    "ASH", "BLK", "CRH", "DRF", "EMB", "FOX", "GRY", "HGM",
]

# Full "City Mascot" names, in the same order as TEAM_CODES.
TEAM_NAMES = [
    "Amberfield Otters", "Bramport Comets", "Cold Harbor Falcons", "Dunmore Badgers",
    "Eastwick Stallions", "Fallowmere Herons", "Glenrock Miners", "Hollis Bay Pilots",
    "Ironvale Wolves", "Juniper Falls Tides", "Kestrel Point Rangers", "Lowmarsh Owls",
    "Millbrook Lynx", "Northgate Bison", "Oakhurst Hornets", "Pinecrest Storm",
    "Quarry Hill Knights", "Redwater Gulls", "Stonebridge Foxes", "Thornbury Raptors",
    "Upper Vale Anchors", "Westmarch Hawks", "Yarrow Vipers", "Zephyr City Titans",
    "Ashdown Moose", "Blackmoor Ravens", "Cresthaven Cougars", "Driftwood Pioneers",
    "Emberly Sentinels", "Foxbury Jets", "Greystone Mustangs", "Highmere Drakes",
]

# Old codes of moved franchises and alternative codes, mapped to the canonical code.
CODE_ALIASES = {"KPO": "KPT", "DRW": "DRF", "JF": "JUF", "HB": "HBY"}

_CITY_NAMES = [n.rsplit(" ", 1)[0] for n in TEAM_NAMES]


def _literal_map(pairs: dict[str, object]) -> Column:
    return literal_map(pairs)


def _code_pairs() -> dict[str, str]:
    pairs = {c: c for c in TEAM_CODES}
    pairs.update(CODE_ALIASES)
    return pairs


def _name_pairs() -> dict[str, str]:
    pairs: dict[str, str] = {}
    for code, full, city in zip(TEAM_CODES, TEAM_NAMES, _CITY_NAMES):
        pairs[full.upper()] = code
        pairs[city.upper()] = code
    return pairs


def canonical_team(col: Column | str) -> Column:
    """Raw team code -> canonical code: trim, upper-case, resolve aliases; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(_literal_map(_code_pairs()), F.upper(F.trim(c)))


def team_from_name(col: Column | str) -> Column:
    """Full team name or city name (any case, padded) -> canonical code; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_element_at(_literal_map(_name_pairs()), F.upper(F.trim(c)))


def team_from_any(col: Column | str) -> Column:
    """Code, alias, full name or city -> canonical code; else null."""
    return F.coalesce(canonical_team(col), team_from_name(col))


def team_id(code: Column | str) -> Column:
    """Canonical code -> 1-based position in alphabetical order of the 32 codes."""
    c = F.col(code) if isinstance(code, str) else code
    ids = {t: i + 1 for i, t in enumerate(sorted(TEAM_CODES))}
    return F.try_element_at(_literal_map(ids), c)
