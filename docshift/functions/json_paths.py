"""Key paths of parsed JSON values, in the notation of declared schema paths (``v.ir[].v.sr``).

Standard library only: these helpers run inside Python tasks on executors.
"""

from __future__ import annotations

import json


def parse_object(text: str | None) -> dict | None:
    """The JSON object at the start of ``text``, or None when the text does not begin with one."""
    if text is None:
        return None
    try:
        value, _ = json.JSONDecoder().raw_decode(text.strip())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_key_paths(value, prefix: str = "") -> set[str]:
    """Paths of every object key in a parsed JSON value.

    Keys join with dots; passing through an array element adds ``[]``. An object whose keys all start with ``$``
    (such as ``{"$date": ...}``) is a single value, so its keys are not paths.
    """
    out: set[str] = set()
    stack = [(value, prefix)]
    while stack:
        node, at = stack.pop()
        if isinstance(node, dict):
            if node and all(k.startswith("$") for k in node):
                continue
            for k, child in node.items():
                path = f"{at}.{k}" if at else k
                out.add(path)
                stack.append((child, path))
        elif isinstance(node, list):
            stack.extend((child, at + "[]") for child in node)
    return out


def json_value_kinds(value: dict) -> set[tuple[str, str]]:
    """``(path, kind)`` of every non-null value inside a parsed JSON object; array elements have paths of their own."""
    out: set[tuple[str, str]] = set()
    stack: list[tuple[object, str]] = [(value, "")]
    while stack:
        node, at = stack.pop()
        if isinstance(node, dict) and node and all(k.startswith("$") for k in node):
            kind = ",".join(sorted(node))
        elif isinstance(node, dict):
            kind = "object"
            stack.extend((child, f"{at}.{k}" if at else k) for k, child in node.items())
        elif isinstance(node, list):
            kind = "array"
            stack.extend((child, f"{at}[]") for child in node)
        else:
            kind = {bool: "boolean", str: "string", type(None): ""}.get(type(node), "number")
        if at and kind:
            out.add((at, kind))
    return out
