"""Reusable column expressions.

All of them compile to JVM expressions (no Python UDF), so filters built from
them can still be pushed into scans and evaluated inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  No spaces, separators or words like NaN.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_WHITE_SPACE = " \t\n\r\x0b\x0c"

# Cell texts that CSV profiling treats as missing, besides an absent field.
MISSING_CELL_TOKENS = ("", "NA", "N/A", "NaN", "null")

# One CSV field at a time: its separating comma (the line gets a leading one,
# so no match is ever empty), then either a quoted field (doubled quotes
# inside, closing quote optional at the end of a line) or a run of non-commas.
# Written as an unrolled loop so that long fields do not recurse in the regex
# engine.
_CSV_FIELD = r',("[^"]*(?:""[^"]*)*"?[^,]*|[^,]*)'
_CSV_QUOTED_BODY = r'^"([^"]*(?:""[^"]*)*)"?([^,]*)\z'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: str | Column) -> Column:
    """The text without surrounding white space (spaces, tabs, line ends)."""
    return F.btrim(_col(text), F.lit(_WHITE_SPACE))


def annual_period(obs_date: str | Column = "obs_date") -> Column:
    """The year of an annual observation date, else NULL.

    A date is annual when, with surrounding white space removed, it is exactly four
    digits; monthly dates, fiscal labels and malformed text give NULL.
    """
    d = trimmed(obs_date)
    return F.when(d.rlike(r"^[0-9]{4}\z"), d.cast("int"))


def is_usable(value: str | Column = "value") -> Column:
    """True when a numeric value is present: neither NULL nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def is_missing_number(value: str | Column) -> Column:
    """NULL or NaN: the missing-value rule for floating-point cells."""
    v = _col(value)
    return v.isNull() | F.isnan(v)


def first_name(names: str | Column = "names") -> Column:
    """The display name: first element of a name list; NULL for a NULL or empty list."""
    return F.get(_col(names), 0)


def is_decimal_text(text: str | Column) -> Column:
    return _col(text).rlike(DECIMAL_PATTERN)


def decimal_text_to_double(text: str | Column) -> Column:
    """Read text as a number when, trimmed, it is a plain decimal; else NULL."""
    t = trimmed(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def rate_per(count: str | Column, population: str | Column, per: int = 100_000) -> Column:
    """Events per ``per`` people, rounded down.

    Divides in double precision first and multiplies afterwards, so results
    are those of the plain floating-point formula (7 per 100,000 gives 6).
    A NULL or zero population gives NULL instead of an error.
    """
    pop = _col(population)
    ratio = F.when(pop != 0, _col(count).cast("double") / pop.cast("double"))
    return F.floor(ratio * F.lit(float(per)))


def label_above(rate: str | Column, baseline: str | Column) -> Column:
    """1.0 when the rate is strictly above the baseline, else 0.0 (ties and NULLs too)."""
    return F.when(_col(rate) > _col(baseline), F.lit(1.0)).otherwise(F.lit(0.0))


def utc_year(ts: str | Column) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def hash_bucket(seed: int | str, *parts: str | Column, modulus: int = 100) -> Column:
    """Deterministic bucket of a key: the first eight hex digits of
    MD5('<seed>|part1|part2...') read as an integer, modulo ``modulus``.

    Unlike a random split, the bucket depends only on the key, never on how
    the data happens to be partitioned.
    """
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces.append(_col(p).cast("string"))
    text = F.concat_ws("|", *pieces)
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(modulus)).cast("int")


def csv_fields(line: str | Column) -> Column:
    """Split one CSV line into its fields, quotes honoured.

    Commas inside double quotes do not separate fields; a doubled quote inside
    a quoted field stands for one quote, and text after a closing quote is kept.  Returns ARRAY<STRING>.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(F.replace(F.regexp_extract(f, _CSV_QUOTED_BODY, 1), F.lit('""'), F.lit('"')),
                     F.regexp_extract(f, _CSV_QUOTED_BODY, 2)),
        ).otherwise(f),
    )


def is_missing_cell(cell: str | Column) -> Column:
    """A CSV cell that counts as missing: absent or one of the missing tokens."""
    c = _col(cell)
    return c.isNull() | c.isin(*MISSING_CELL_TOKENS)
