"""Series ids and revision labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridsettle.config import SERIES_ID_ATTRIBUTES

# Extract file names: sysimb_<zone>_v<revision>.csv
EXTRACT_FILE_PATTERN = r"^sysimb_([a-z0-9]+)_v([0-9]+)[.]csv$"


def series_id(attributes: dict[str, Column] | None = None) -> Column:
    """Lower-case hex MD5 of a series' attributes, joined without separator.

    By default each attribute is the column of its name. NULL attributes count as
    empty text, so an empty `class` read back from CSV hashes like the empty string
    it was written as.
    """
    values = attributes or {a: F.col(a) for a in SERIES_ID_ATTRIBUTES}
    return F.md5(F.concat_ws("", *[F.coalesce(values[a], F.lit("")) for a in SERIES_ID_ATTRIBUTES]))


def extract_zone(file_name: Column | str) -> Column:
    """Balance zone ZN_<ZONE> of an extract file name, NULL for other names."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    zone = F.regexp_extract(f, EXTRACT_FILE_PATTERN, 1)
    return F.when(f.rlike(EXTRACT_FILE_PATTERN), F.concat(F.lit("ZN_"), F.upper(zone)))


def extract_revision(file_name: Column | str) -> Column:
    """Revision V<k> of an extract file name; other names pass through unchanged."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    number = F.regexp_extract(f, EXTRACT_FILE_PATTERN, 2)
    return F.when(f.rlike(EXTRACT_FILE_PATTERN), F.concat(F.lit("V"), number)).otherwise(f)


def price_revision(name: Column | str) -> Column:
    """Revision suffix V0, V1 or V2 of a price series name, NULL for final series."""
    n = F.col(name) if isinstance(name, str) else name
    return F.when(n.rlike(r"_V[0-9]+$"), F.regexp_extract(n, r"_(V[0-9]+)$", 1))


def price_base_name(name: Column | str) -> Column:
    """Price series name without its revision suffix."""
    n = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(n, r"_V[0-9]+$", "")
