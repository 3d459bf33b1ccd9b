"""DuckDB SQL fragments for epoch times, shared by the ``*_sql`` modules."""


def floor_div(value: str, divisor: int) -> str:
    return f"((({value}) - ((({value}) % {divisor} + {divisor}) % {divisor})) // {divisor})"


def utc_day(value: str, units_per_second: int = 1) -> str:
    return (
        f"(DATE '1970-01-01' + {floor_div(value, 86400 * units_per_second)}::INTEGER)"
    )


def window_ends(millis: str, size: int, slide: int) -> str:
    """Build SQL yielding one row per window containing ``millis``, with its end in epoch millis."""
    steps = f"unnest(range(1, {size // slide} + 1))"
    return f"(({floor_div(millis, slide * 1000)} + {steps}) * {slide * 1000})"
