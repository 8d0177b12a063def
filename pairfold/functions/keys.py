"""Key normalization for compound and target text.

All functions return Spark Columns built from SQL built-ins, so they run in
the JVM next to the scan and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad .. hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# Texts that mean "no target" in the landed files; compared exactly.
MISSING_TARGET_TEXTS = ["", "nan", "None"]

# Atom tokens of a compound line notation, tried in this order at each
# position: a bracketed atom, the two-letter halogens, the one-letter
# organic-subset elements, the aromatic lower-case elements.
ATOM_TOKEN_PATTERN = r"\[[^\]]+\]|Br|Cl|[BCNOPSFI]|[bcnops]"

# A bracketed atom whose element is hydrogen: optional isotope, then H not
# followed by a lower-case letter ([H], [2H], [H+]; not [Hg] or [He]).
HYDROGEN_ATOM_PATTERN = r"^\[[0-9]*H[^a-z]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def clean_key(c) -> Column:
    """Missing to null, surrounding white space removed, empty to null."""
    return F.nullif(strip_white_space(c), F.lit(""))


def is_missing_target(c) -> Column:
    """True when the target is null or exactly one of the missing-value texts."""
    t = col_of(c)
    return t.isNull() | t.isin(*MISSING_TARGET_TEXTS)


def atom_tokens(c) -> Column:
    """Array of atom tokens read left to right; other characters are skipped."""
    return F.regexp_extract_all(col_of(c), F.lit(ATOM_TOKEN_PATTERN), 0)


def heavy_atom_count(c) -> Column:
    """Number of non-hydrogen atom tokens of one fragment."""
    return F.size(F.filter(atom_tokens(c), lambda t: ~t.rlike(HYDROGEN_ATOM_PATTERN)))


def fragments(c) -> Column:
    """Non-empty dot-separated pieces of the cleaned text (null stays null)."""
    return F.filter(F.split(clean_key(c), r"\."), lambda x: x != "")


def largest_fragment_struct(c) -> Column:
    """Struct(heavy_atoms, fragment) of the heaviest fragment, the first one on ties."""
    best = F.array_max(F.transform(
        fragments(c),
        lambda x, i: F.struct(heavy_atom_count(x).alias("w"), (-i).alias("ni"), x.alias("f"))))
    return F.struct(best["f"].alias("fragment"), best["w"].alias("heavy_atoms"))


def largest_fragment(c) -> Column:
    """The fragment with the most heavy atoms, dropping salts and solvents."""
    return largest_fragment_struct(c)["fragment"]


def normalize_drug_id(c) -> Column:
    """Compound ids spelled as floats (``50123.0``) lose the ``.0``."""
    return F.regexp_replace(col_of(c), r"^([0-9]+)\.0$", "$1")
