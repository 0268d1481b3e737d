"""Column -> Column building blocks.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.functions import rules

DECIMAL = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_recode(c: Column | str, mapping: Iterable[tuple[str, str]]) -> Column:
    """Apply ordered, unanchored regex rewrites; each sees the previous output."""
    out = _col(c)
    for pattern, replacement in mapping:
        plain = (pattern + replacement).replace(" ", "").isalnum()  # the same result without a regex
        out = F.replace(out, F.lit(pattern), F.lit(replacement)) if plain else F.regexp_replace(out, pattern, replacement)
    return out


def exact_recode(c: Column | str, mapping: Iterable[tuple[str, str]], default: Column | str | None = None) -> Column:
    """Exact lookup; unmatched values (NULL too) give ``default``.

    ``default=None`` keeps the input value.
    """
    c = _col(c)
    pairs = list(mapping)
    out = F.when(c == pairs[0][0], F.lit(pairs[0][1]))
    for key, value in pairs[1:]:
        out = out.when(c == key, F.lit(value))
    if default is None:
        return out.otherwise(c)
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def normalize_marital(c: Column | str) -> Column:
    return regex_recode(c, rules.MARITAL_RULES)


def normalize_gender(c: Column | str) -> Column:
    return regex_recode(c, rules.GENDER_RULES)


def normalize_color(c: Column | str) -> Column:
    """Unanchored colour rewrites ('bleu nuit' becomes 'blue nuit')."""
    return regex_recode(c, rules.COLOR_RULES)


def normalize_length(c: Column | str, unknown: str | None = None) -> Column:
    """Exact length lookup; others are kept, or replaced by ``unknown`` when given."""
    return exact_recode(c, rules.LENGTH_RULES, unknown)


def repair_brand(c: Column | str) -> Column:
    """Repair the accented spellings of one make, then upper-case."""
    pattern, fix = rules.BRAND_REPAIR
    start = pattern.rstrip(".")  # few makes have it, and a search for plain text is cheaper than one for a pattern
    return F.upper(F.when(F.contains(_col(c), F.lit(start)), F.regexp_replace(_col(c), pattern, fix)).otherwise(_col(c)))


def to_int(c: Column | str) -> Column:
    """Text to int, truncated toward zero; malformed or out of range gives NULL."""
    return _col(c).try_cast("double").try_cast("int")


def to_decimal(c: Column | str, dtype: str = DECIMAL) -> Column:
    """Text to decimal; malformed gives NULL (a leading '+' parses)."""
    return _col(c).try_cast(dtype)


def parse_bool(c: Column | str, default: bool | None = None) -> Column:
    """Case-insensitive 'true'/'false'; anything else gives ``default``."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False)).otherwise(F.lit(default))


def derive_income(debt_rate: Column | str) -> Column:
    """Generated income column: round(debt_rate / 0.3, 2), halves away from zero."""
    return F.round(_col(debt_rate) / F.lit(0.3).cast("decimal(1,1)"), 2).cast(DECIMAL)


def parse_euro_amount(c: Column | str) -> Column:
    """Euro text ('+4 140€ 1', '-', 'Â664€') to decimal(18,2).

    Cut from the first euro sign, turn a lone '-' into 0, strip U+00C2, U+00A0,
    spaces and double quotes, then cast; anything else is NULL.
    """
    cut = F.regexp_replace(_col(c), "€[\\s\\S]*", "")
    zeroed = F.when(cut == "-", F.lit("0")).otherwise(cut)
    stripped = F.regexp_replace(zeroed, '[\\u00C2\\u00A0 "]', "")
    return stripped.try_cast(DECIMAL)


def split_brand(c: Column | str) -> Column:
    """Make of a 'MAKE model' label: text before the first space, unquoted, upper-case."""
    return F.upper(F.regexp_replace(F.substring_index(_col(c), " ", 1), '"', ""))


def split_model(c: Column | str) -> Column:
    """Model of a 'MAKE model' label: every match of [A-Z]+\\s(.+) becomes its group."""
    return F.upper(F.regexp_replace(F.regexp_replace(_col(c), "[A-Z]+\\s(.+)", "$1"), '"', ""))


def concat_label(*cols: Column | str, sep: str = " ") -> Column:
    """Join values with ``sep``, skipping NULLs (not NULL-propagating like concat)."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def bucket_ranges(
    c: Column | str, bands: Sequence[tuple[str, float, float]], above: str | None, otherwise: str
) -> Column:
    """Label ranges, first match wins. The first band is closed, later ones are
    right-closed (low < x <= high); ``above`` labels x beyond the last band."""
    c = _col(c)
    label, low, high = bands[0]
    out = F.when((c >= low) & (c <= high), F.lit(label))
    for label, low, high in bands[1:]:
        out = out.when((c > low) & (c <= high), F.lit(label))
    if above is not None:
        out = out.when(c > bands[-1][2], F.lit(above))
    return out.otherwise(F.lit(otherwise))


def age_band(c: Column | str) -> Column:
    """Dashboard age bands, inclusive; NULL and the rest fall to '46+'."""
    c = _col(c)
    label, low, high = rules.AGE_BANDS[0]
    out = F.when(c.between(low, high), F.lit(label))
    for label, low, high in rules.AGE_BANDS[1:]:
        out = out.when(c.between(low, high), F.lit(label))
    return out.otherwise(F.lit(rules.AGE_BAND_ELSE))


def round_to_multiple(c: Column | str, step: int = 100) -> Column:
    """Nearest multiple of ``step``, halves away from zero (250 -> 300)."""
    return (F.round(_col(c) / F.lit(step), 0) * F.lit(step)).cast("decimal(18,0)")


def floor_to_int(c: Column | str) -> Column:
    return F.floor(_col(c)).cast("int")


def enum_position(c: Column | str, domain: Sequence[str]) -> Column:
    """1-based position of a value in its declared domain (0 when absent)."""
    return F.array_position(F.array(*[F.lit(v) for v in domain]), _col(c))


def json_row(*cols: Column | str) -> Column:
    """A row as a JSON object text, NULL fields written as null."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def is_json_object(text: Column) -> Column:
    """Whether the text is one JSON object with nothing after it."""
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>")) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def row_fingerprint(c: Column | str) -> Column:
    """SHA-256 hex of a text column, such as a JSON payload."""
    return F.sha2(_col(c), 256)


def any_in(cols: Iterable[Column | str], values: Sequence[str]) -> Column:
    """True when any of the columns equals one of ``values`` (NULL counts as no)."""
    arr = F.array(*[_col(c) for c in cols])
    return F.exists(arr, lambda x: F.coalesce(x.isin(list(values)), F.lit(False)))
