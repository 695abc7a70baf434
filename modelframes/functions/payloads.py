"""Strict parsing of JSON request payloads in the JVM.

``from_json`` is too lenient for a prediction service: it ignores trailing text, keeps the earlier value when a
duplicate key has the wrong type, and reads ``"4.2"`` and ``4.2`` as the same string. To avoid this, every JSON string
is prefixed with a marker and all values are read as text. Quoted numbers then no longer parse as numbers, and a
payload cannot forge the unprefixed sentinel key used to verify that the whole input was consumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelframes.functions.columns import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_KEY_PREFIX = "~"


def parse_json_object(payload: Column) -> Column:
    """Parse a payload into the member map used by the functions below; null unless it is exactly one JSON object."""
    prefixed = F.regexp_replace(payload, _JSON_STRING, f'"{_KEY_PREFIX}$1"')
    parsed = F.from_json(
        F.concat(F.lit("["), prefixed, F.lit(',{"end":0}]')),
        "array<map<string,string>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_object(objects: Column) -> Column:
        return F.when(
            (F.size(objects) == 2) & F.map_contains_key(F.get(objects, 1), "end"),
            F.get(objects, 0),
        )

    return let(parsed, extract_single_object)


def has_member(members: Column, key: str) -> Column:
    return F.map_contains_key(members, _KEY_PREFIX + key)


def get_member(members: Column, key: str) -> Column:
    """Return the JSON text of the last member with this key, or null if it is missing or JSON null."""
    position_from_end = F.array_position(
        F.reverse(F.map_keys(members)), _KEY_PREFIX + key
    ).cast("int")
    return F.get(F.map_values(members), F.size(members) - position_from_end)


def is_non_empty_array(value: Column) -> Column:
    return F.coalesce(value.rlike(r"\A\[\s*+[^\]]"), F.lit(False))


def parse_positional_instance(value: Column) -> Column:
    """Parse a JSON array as doubles; null if it contains anything other than numbers and nulls."""
    return F.from_json(value, "array<double>")


def parse_named_instance(members: Column, names: Sequence[str]) -> Column:
    """Parse the named members as an array of doubles, with null for each missing or non-numeric value."""
    return F.array(*[get_member(members, name).try_cast("double") for name in names])


def parse_instance_list(value: Column, names: Sequence[str]) -> Column:
    """Parse a JSON array of instances in the format of the first (positional or named); null if formats are mixed."""
    named_instances = F.transform(
        F.from_json(value, "array<map<string,string>>"),
        lambda item: parse_named_instance(item, names),
    )
    return F.when(
        value.rlike(r"\A\[\s*\["), F.from_json(value, "array<array<double>>")
    ).otherwise(named_instances)


def all_instances_complete(instances: Column, n_features: int) -> Column:
    """Check that every instance contains exactly ``n_features`` finite numbers."""

    def all_finite(sorted_values: Column) -> Column:
        return (F.get(sorted_values, 0) > float("-inf")) & (
            F.try_element_at(sorted_values, F.lit(-1)) < float("inf")
        )

    # Nulls sort first, so checking the first and last sorted values is sufficient.
    sizes_match = F.forall(instances, lambda instance: F.size(instance) == n_features)
    return F.coalesce(
        sizes_match & let(F.sort_array(F.flatten(instances)), all_finite), F.lit(False)
    )
