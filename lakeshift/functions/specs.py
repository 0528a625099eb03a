"""Expressions over submitted application specs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Spark setting whose key contains this text carries a storage account key.
SECRET_KEY_MARKER = "fs.azure.account.key."
# Host suffix closing the account name in such a key.
SECRET_KEY_SUFFIX = ".blob.core.windows.net"

# Memory text: digits, then optionally a unit k/m/g/t optionally followed by b (case ignored).
_MEMORY_PATTERN = r"^([0-9]+)(([kmgt])b?)?\z"
_UNIT_TO_MIB = {"k": 1.0 / 1024, "m": 1.0, "g": 1024.0, "t": 1024.0 * 1024}

# Object-store address: scheme://container@account.host/path
_STORAGE_URI_PATTERN = r"(?s)^(wasb|wasbs|abfs|abfss)://([^/@.]+)@([^/@.]+)\.([^/]*)(?:/(.*))?\z"

# A name the cluster accepts: lower-case letters, digits and '-', starting and ending with a
# letter or digit, at most 63 characters. Patterns end in \z, the end of the text: in Java
# regular expressions '$' also matches before a final line break.
_VALID_NAME_PATTERN = r"^[a-z0-9]([a-z0-9-]*[a-z0-9])?\z"
MAX_NAME_LENGTH = 63


def memory_mib(text: Column | str) -> Column:
    """Memory request in MiB as double; null for text outside the accepted form.

    Surrounding white space is ignored and so is case; no unit means MiB. Forms such as
    '1.5g', '768mi' or '' give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    cleaned = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    matches = cleaned.rlike(_MEMORY_PATTERN)
    amount = F.regexp_extract(cleaned, _MEMORY_PATTERN, 1).cast("double")
    unit = F.regexp_extract(cleaned, _MEMORY_PATTERN, 3)
    factor = F.lit(1.0)
    for letter, mib in _UNIT_TO_MIB.items():
        factor = F.when(unit == F.lit(letter), F.lit(mib)).otherwise(factor)
    return F.when(matches, amount * factor)


def storage_uri_parts(value: Column | str) -> Column:
    """Struct(scheme, container, account, host, path) for an object-store address, else null."""
    value = F.col(value) if isinstance(value, str) else value

    def part(index: int) -> Column:
        return F.regexp_extract(value, _STORAGE_URI_PATTERN, index)

    return F.when(
        value.rlike(_STORAGE_URI_PATTERN),
        F.struct(
            part(1).alias("scheme"),
            part(2).alias("container"),
            part(3).alias("account"),
            part(4).alias("host"),
            part(5).alias("path"),
        ),
    )


def name_violation(name: Column | str) -> Column:
    """Null for a valid application name, else 'underscore', 'too_long' or 'invalid'."""
    name = F.col(name) if isinstance(name, str) else name
    valid = name.rlike(_VALID_NAME_PATTERN) & (F.length(name) <= MAX_NAME_LENGTH)
    return (
        F.when(valid, F.lit(None).cast("string"))
        .when(F.instr(name, "_") > 0, F.lit("underscore"))
        .when(F.length(name) > MAX_NAME_LENGTH, F.lit("too_long"))
        .otherwise(F.lit("invalid"))
    )


def image_version(image: Column | str) -> Column:
    """The digits.digits.digits version leading an image tag, or null.

    The tag is the text after the last ':' when that ':' comes after the last '/'.
    """
    image = F.col(image) if isinstance(image, str) else image
    tag = F.regexp_extract(image, r":([^:/]*)$", 1)
    version = F.regexp_extract(tag, r"^([0-9]+\.[0-9]+\.[0-9]+)", 1)
    return F.when(version != F.lit(""), version)
