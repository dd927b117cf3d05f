"""Schema registry held as a table: ``subject, version, schema_id, schema``.

Lookups that feed a decoder collect only schema metadata to the driver (a
registry holds at most thousands of schemas); message rows never leave the
executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_versions(registry_df: DataFrame) -> DataFrame:
    """Latest (version, schema_id, schema) per subject, as a small aggregate."""
    latest = F.max_by(F.struct("version", "schema_id", "schema"), F.col("version"))
    return registry_df.groupBy("subject").agg(latest.alias("l")).select(
        "subject",
        F.col("l.version").alias("version"),
        F.col("l.schema_id").alias("schema_id"),
        F.col("l.schema").alias("schema"),
    )


def canonical(schema_text: str) -> str:
    """Schema text with insignificant white space and member order removed."""
    return json.dumps(json.loads(schema_text), sort_keys=True, separators=(",", ":"))


def check_backward_compatible(new_schema: str, old_schema: str) -> list[str]:
    """Problems that stop a reader with ``new_schema`` reading ``old_schema`` data.

    A field added without a default, or a field whose type changes, is
    refused; removing a field or adding one with a default is allowed.
    """
    new = json.loads(new_schema)
    old = json.loads(old_schema)
    problems: list[str] = []
    _compare(new, old, "", problems)
    return problems


def _type_sig(t):
    if isinstance(t, list):
        return [_type_sig(x) for x in t]
    if isinstance(t, dict):
        if t.get("type") == "record":
            return ("record", t.get("name"))
        return t.get("type"), t.get("logicalType")
    return t


def _compare(new, old, path, problems):
    if not (isinstance(new, dict) and new.get("type") == "record" and isinstance(old, dict)):
        return
    old_fields = {f["name"]: f for f in old.get("fields", [])}
    for f in new.get("fields", []):
        name = f"{path}{f['name']}"
        if f["name"] not in old_fields:
            if "default" not in f:
                problems.append(f"added field {name} has no default")
            continue
        nt, ot = f["type"], old_fields[f["name"]]["type"]
        nr = _record_of(nt)
        orr = _record_of(ot)
        if nr is not None and orr is not None:
            _compare(nr, orr, name + ".", problems)
        elif _type_sig(nt) != _type_sig(ot):
            problems.append(f"field {name} changes type")


def _record_of(t):
    if isinstance(t, dict) and t.get("type") == "record":
        return t
    if isinstance(t, list):
        recs = [x for x in t if isinstance(x, dict) and x.get("type") == "record"]
        return recs[0] if recs else None
    return None
