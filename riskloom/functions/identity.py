"""Composite identity values.

The composite identities are plain concatenations without a separator; any null
part makes the whole value null (SQL ``||`` semantics, so ``concat``, never
``concat_ws``).  Dates render as yyyy-MM-dd and numbers as plain digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(c: Column) -> Column:
    return c.cast("string")


def fullname(first: str = "firstname", last: str = "lastname") -> Column:
    return F.concat(F.col(first), F.col(last))


def bdname() -> Column:
    """firstname || dob || lastname."""
    return F.concat(F.col("firstname"), as_text(F.col("dob")), F.col("lastname"))


def zipname() -> Column:
    """firstname || zip5 || lastname."""
    return F.concat(F.col("firstname"), F.col("zip5"), F.col("lastname"))


def ssnname() -> Column:
    """firstname || ssn || lastname."""
    return F.concat(F.col("firstname"), as_text(F.col("ssn")), F.col("lastname"))


# attribute name -> expression producing its text value
ATTRIBUTES = {
    "address": lambda: F.col("address"),
    "phone": lambda: as_text(F.col("homephone")),
    "zip": lambda: F.col("zip5"),
    "bd": lambda: as_text(F.col("dob")),
    "ssn": lambda: as_text(F.col("ssn")),
    "bdname": bdname,
    "zipname": zipname,
    "ssnname": ssnname,
    "fullname": fullname,
}


def attribute(name: str) -> Column:
    return ATTRIBUTES[name]()
