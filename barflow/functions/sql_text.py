"""Helpers for building SQL expression strings."""


def identifier(name: str) -> str:
    """Quote a column or field name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, result: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within the ``result`` expression."""
    # Aggregating an empty array passes the initial value to the finish function, without the copy ``transform`` makes.
    return f"aggregate(array(), {value}, (start, _) -> start, {name} -> {result})"
