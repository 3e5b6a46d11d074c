"""Arithmetic on doubles that propagates nulls and never fails on division by zero."""


def is_finite(value: str) -> str:
    """Check whether a value is finite. Also false for NaN, which Spark orders above infinity."""
    return f"(abs({value}) < double('inf'))"


def clip_at_zero(value: str) -> str:
    """Replace negative values with 0, preserving nulls. ``greatest`` would turn null into 0."""
    return f"IF({value} < 0, 0D, {value})"


def round_up(value: str) -> str:
    """Return the ceiling as a double. Spark's ``ceil`` saturates at the bigint limit; doubles that large are whole."""
    return f"IF(abs({value}) < 1e18D, double(ceil({value})), {value})"


def round_down(value: str) -> str:
    return f"IF(abs({value}) < 1e18D, double(floor({value})), {value})"


def percent(numerator: str, denominator: str) -> str:
    return f"try_divide(100D * ({numerator}), {denominator})"


def percent_change(value: str, base: str) -> str:
    return f"(100D * (try_divide({value}, {base}) - 1D))"
