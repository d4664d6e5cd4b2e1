"""Column functions for geographic codes, candidate labels and numbers held as text.

Every function returns a Column expression built from ``pyspark.sql.functions``
so it stays inside whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation, as a source office may type a code: "1", "1.0", "53.", "1e2".
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A valid commune key: five digits, or the Corsican 2A / 2B followed by three digits.
VALID_COMMUNE = r"^([0-9]{5}|2[AB][0-9]{3})$"

# A zone label that names a department: a department code, a dash and a space ("01 - Ain").
DEPARTMENT_ZONE = r"^([0-9]{2,3}|2[AB]) - "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_pad(c, width: int) -> Column:
    """Trim and left-pad with zeros to ``width``, never truncating longer text."""
    t = F.trim(_col(c))
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def integer_text(c) -> Column:
    """Numeric text made integer ("1.0" -> "1", "53.7" -> "53"); other text trimmed, unchanged."""
    t = F.trim(_col(c))
    as_long = F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double").try_cast("long"))
    return F.coalesce(as_long.cast("string"), t)


def normalize_department(c) -> Column:
    """Department code: trimmed, numeric text made integer, upper-cased, zero-padded to 2."""
    return zero_pad(F.upper(integer_text(c)), 2)


def normalize_commune_part(c) -> Column:
    """Commune number within its department: numeric text made integer, zero-padded to 3."""
    return zero_pad(integer_text(c), 3)


def normalize_codgeo(code_dep, code_com) -> Column:
    """Commune key from department and commune codes; empty string when either is null.

    (1, 4) -> 01004, (1.0, 53.0) -> 01053, (2a, 7) -> 2A007, (971, 5) -> 971005.
    """
    d, c = _col(code_dep), _col(code_com)
    key = F.concat(normalize_department(d), normalize_commune_part(c))
    return F.when(d.isNull() | c.isNull(), F.lit("")).otherwise(key)


def department_of_key(code_geo) -> Column:
    """Department part of a normalised commune key: two characters, three for 97x overseas keys."""
    k = _col(code_geo)
    return F.when((F.length(k) == 6) & k.startswith("97"), F.substring(k, 1, 3)).otherwise(
        F.substring(k, 1, 2)
    )


def department_prefix(c) -> Column:
    """First two characters of a commune code or zone label (all 97x share 97)."""
    return F.substring(F.trim(_col(c)), 1, 2)


def civil_department(c) -> Column:
    """Department of a civil-status record: like :func:`normalize_department`, empty becomes 00."""
    return normalize_department(c)


def is_valid_commune(c) -> Column:
    return _col(c).rlike(VALID_COMMUNE)


def safe_label(c) -> Column:
    """Candidate column label: trimmed, characters outside A-Z a-z 0-9 become _, cut to 50."""
    return F.substring(F.regexp_replace(F.trim(_col(c)), "[^A-Za-z0-9]", "_"), 1, 50)


def split_label(label) -> tuple[Column, Column]:
    """(nom, prenom) of a label: _ becomes a space, empty words dropped, nom is the last word."""
    words = F.array_remove(F.split(_col(label), "_"), "")
    n = F.size(words)
    nom = F.when(n > 0, F.element_at(words, -1))
    prenom = F.when(n > 1, F.array_join(F.slice(words, 1, n - 1), " ")).otherwise(F.lit(""))
    return nom, prenom


def to_number(c) -> Column:
    """Text read as a double; unreadable text gives null (never an error under ANSI mode)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def to_number_comma(c, na_tokens=("NA", "na", "")) -> Column:
    """Number written with a decimal comma; the listed tokens are missing."""
    t = F.trim(_col(c))
    return F.when(~t.isin(*na_tokens), to_number(F.translate(t, ",", ".")))


def truncate_to_long(x) -> Column:
    """Double truncated toward zero as a long."""
    return _col(x).try_cast("long")


def four_digit_year(c) -> Column:
    """Integer year when the trimmed text is exactly four digits, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike("^[0-9]{4}$"), t.cast("int"))


def digit_year(c) -> Column:
    """Integer year when the trimmed text is all digits, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int"))


def first_non_empty(*cols) -> Column:
    """First argument whose trimmed text is non-empty (null counts as empty)."""
    out = None
    for c in reversed(cols):
        t = F.trim(_col(c))
        cand = F.when(F.length(t) > 0, t)
        out = cand if out is None else F.coalesce(cand, out)
    return out
