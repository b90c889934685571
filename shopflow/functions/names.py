"""Column-name helpers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def camel_case(name: str) -> str:
    """snake_case to camelCase: ``iso_3166_2`` -> ``iso31662``, ``area_code`` -> ``areaCode``."""
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


def to_camel_case(df: DataFrame) -> DataFrame:
    return df.toDF(*[camel_case(c) for c in df.columns])


IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_identifier(name: str) -> str:
    """Reject names that are not plain identifiers before they reach DDL or SQL text."""
    if not IDENTIFIER.match(name or ""):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name
