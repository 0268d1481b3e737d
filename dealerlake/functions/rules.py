"""Dealership recoding rules, kept as data so the operators stay generic.

Each rule list is applied in the order written; patterns are Java regular
expressions as used by ``regexp_replace``.
"""

from __future__ import annotations

# Marital status, French label -> warehouse value. Ordered, unanchored and
# case-sensitive; the dot absorbs a mis-decoded accent. "Seule" must precede "Seul".
MARITAL_RULES: list[tuple[str, str]] = [
    ("C.libataire", "single"),
    ("Divorc.e", "divorced"),
    ("En Couple", "couple"),
    ("Mari.+", "married"),
    ("Seule", "single"),
    ("Seul", "single"),
]

# Gender, French label -> M/F. Ordered, unanchored, case-sensitive.
GENDER_RULES: list[tuple[str, str]] = [
    ("Masculin", "M"),
    ("F.minin", "F"),
    ("Homme", "M"),
    ("Femme", "F"),
]

# Colour, French -> English. Used both as unanchored rewrites (CSV cleaning)
# and as an exact lookup (document cleaning).
COLOR_RULES: list[tuple[str, str]] = [
    ("blanc", "white"),
    ("bleu", "blue"),
    ("gris", "grey"),
    ("noir", "black"),
    ("rouge", "red"),
]

# Body length, French -> warehouse enum, exact match.
LENGTH_RULES: list[tuple[str, str]] = [
    ("courte", "short"),
    ("moyenne", "medium"),
    ("longue", "long"),
    ("très longue", "very_long"),
]

# The make whose accented spellings are repaired, as a pattern and its fix.
BRAND_REPAIR: tuple[str, str] = ("Hyunda.", "Hyundai")

# Enum domains of the warehouse, in declared order (the order used for sorting).
LENGTH_DOMAIN: list[str] = ["short", "medium", "long", "very_long"]
COLOR_DOMAIN: list[str] = ["white", "blue", "grey", "black", "red"]
MARITAL_DOMAIN: list[str] = ["single", "couple", "married", "divorced", "widowed"]
GENDER_DOMAIN: list[str] = ["M", "F"]

# Placeholders that mark a missing value in the raw files, per kind of column.
LABEL_PLACEHOLDERS: list[str] = ["", "?", "è", " ", "N/D"]
NUMBER_PLACEHOLDERS: list[str] = ["", "?", " ", "-1"]
FLAG_PLACEHOLDERS: list[str] = ["", "?"]
# Any-field placeholders of the prospect record list ("-1" passes there).
RECORD_PLACEHOLDERS: list[str] = ["", "?", "è", " ", "N/D"]

# Age bands of the dashboards: (label, low, high), inclusive; the rest is "46+".
AGE_BANDS: list[tuple[str, int, int]] = [("18-25", 18, 25), ("26-35", 26, 35), ("36-45", 36, 45)]
AGE_BAND_ELSE = "46+"

# CO2 histogram bands: (label, low, high) meaning low < x <= high, except the
# first, which is closed on both ends. Values in (400, 500] keep the dashboard's
# "301-400" label.
CO2_BANDS: list[tuple[str, float, float]] = [
    ("0-100", 0, 100),
    ("101-200", 100, 200),
    ("201-300", 200, 300),
    ("301-400", 300, 400),
    ("301-400", 400, 500),
]
CO2_BAND_ABOVE = "500+"
CO2_BAND_ELSE = "N"

# Demographic encodings of the learning features.
MARITAL_CODES: dict[str, int] = {"single": 1, "divorced": 1, "widowed": 1, "couple": 2, "married": 2}
GENDER_CODES: dict[str, int] = {"F": 0, "M": 1}
