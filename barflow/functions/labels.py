"""Display labels for the dashboard.

Numbers are formatted as doubles and rounded half to even, matching Python's format strings.
"""

# Badges by signal, followed by the fallback for any other value.
_BADGES = {"BUY": "🟢", "SELL": "🔴"}
_OTHER_BADGE = "🟡"


def volume_label(volume: str) -> str:
    """Format a volume as ``2.50M`` for millions, ``2.5K`` for thousands, and otherwise as a plain number."""
    return f"""CASE
        WHEN {volume} >= 1000000 THEN format_number({volume} / 1e6D, '0.00') || 'M'
        WHEN {volume} >= 1000 THEN format_number({volume} / 1e3D, '0.0') || 'K'
        ELSE string({volume})
    END"""


def price_label(price: str) -> str:
    """Format a price as ``$12.50``."""
    return f"'$' || format_number(double({price}), '0.00')"


def return_label(percent: str) -> str:
    """Format a return as ``+1.25%`` or ``-0.40%``, or as ``N/A`` if it is null."""
    return f"coalesce(format_number(double({percent}), '+0.00;-0.00') || '%', 'N/A')"


def signal_badge(signal: str) -> str:
    """Return a green dot for ``BUY``, a red dot for ``SELL`` and a yellow dot otherwise."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{badge}'" for name, badge in _BADGES.items()
    )
    return f"CASE {signal} {when_clauses} ELSE '{_OTHER_BADGE}' END"


def direction(percent: str) -> str:
    """Return ``down`` for a negative change and ``up`` for anything else, including null."""
    return f"if({percent} < 0, 'down', 'up')"
