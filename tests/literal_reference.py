"""Brute-force patch-list decoder used to check the Spark expressions.

It parses a cell with Python's own grammar (``ast``), never evaluating it,
and accepts exactly the literal shapes a printed patch list may contain.
"""

from __future__ import annotations

import ast


def _allowed(node: ast.AST) -> bool:
    if isinstance(node, ast.Constant):
        return node.value is None or isinstance(node.value, (str, int, float, bool))
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.USub, ast.UAdd)):
        return isinstance(node.operand, ast.Constant) and isinstance(
            node.operand.value, (int, float)
        )
    if isinstance(node, ast.List):
        return all(_allowed(e) for e in node.elts)
    if isinstance(node, ast.Dict):
        return all(k is not None and _allowed(k) for k in node.keys) and all(
            _allowed(v) for v in node.values
        )
    if isinstance(node, ast.Call):
        f = node.func
        return (
            isinstance(f, ast.Attribute)
            and isinstance(f.value, ast.Name)
            and f.value.id == "datetime"
        )
    return False


def decode(cell: str | None):
    """Top-level entries of a printed list, or None when it does not decode."""
    if cell is None:
        return None
    text = cell.strip()
    if not text:
        return None
    try:
        tree = ast.parse(text, mode="eval").body
    except (SyntaxError, ValueError, RecursionError):
        return None
    if not isinstance(tree, ast.List) or not _allowed(tree):
        return None
    return tree.elts


def state_of(entry: ast.AST) -> str | None:
    """Text value of a dict entry's last ``State`` key, else None."""
    if not isinstance(entry, ast.Dict):
        return None
    value = None
    for k, v in zip(entry.keys, entry.values):
        if isinstance(k, ast.Constant) and k.value == "State":
            value = v.value if isinstance(v, ast.Constant) and isinstance(v.value, str) else None
    return value


def count_state(cell: str | None, state: str) -> int:
    entries = decode(cell) or []
    return sum(1 for e in entries if (s := state_of(e)) is not None and s.strip().lower() == state)


def is_ok(cell: str | None) -> bool:
    return cell is None or cell.strip() == "" or decode(cell) is not None


def text_states(cell: str | None) -> list[str]:
    """Stripped, lower-cased text State of each top-level dict entry."""
    out = []
    for entry in decode(cell) or []:
        state = state_of(entry)
        if state is not None:
            out.append(state.strip().lower())
    return out
