"""Pure-Python reference implementation of schema drift detection for JSON responses."""

from collections import defaultdict
from itertools import pairwise

from tests.support.sequential import json_object, responses

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
}


def _collect_json_fields(value, path, fields_by_parent):
    if isinstance(value, list):
        for item in value:
            _collect_json_fields(item, f"{path}[]", fields_by_parent)
    elif isinstance(value, dict):
        field_types = fields_by_parent[path]
        for key, child in value.items():
            field_types[f"{path}.{key}"].append(JSON_TYPES.get(type(child)))
            _collect_json_fields(child, f"{path}.{key}", fields_by_parent)


def detect_schema_changes(
    captures, parser=lambda capture: json_object(capture["body"])
):
    daily_schemas = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    histories = defaultdict(list)
    for row in responses(captures).values():
        if row["source"] in ("hb", "ty"):
            _collect_json_fields(
                parser(row),
                "$",
                daily_schemas[row["source"], row["kind"], row["fetched_at"].date()],
            )
    for (source, kind, day), fields_by_parent in sorted(daily_schemas.items()):
        for parent, field_types in fields_by_parent.items():
            histories[source, kind, parent].append((day, field_types))
    for (source, kind, _), history in histories.items():
        for (previous_day, previous_fields), (day, current_fields) in pairwise(history):
            for path in previous_fields.keys() | current_fields.keys():
                previous, current = previous_fields.get(path, []), current_fields.get(
                    path, []
                )
                previous_types, types = (
                    sorted(set(observed_types) - {None})
                    for observed_types in (previous, current)
                )
                if (
                    not previous
                    or not current
                    or (previous_types and types and previous_types != types)
                ):
                    yield {
                        "source": source,
                        "kind": kind,
                        "path": path,
                        "fetch_day": day,
                        "previous_day": previous_day,
                        "change": (
                            "retyped"
                            if previous and current
                            else "added" if current else "removed"
                        ),
                        "occurrences": len(current),
                        "previous_occurrences": len(previous),
                        "types": types,
                        "previous_types": previous_types,
                    }
