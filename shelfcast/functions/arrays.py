"""Statistics over short arrays of daily units, ordered from oldest to newest."""


def array_tail(values: str, count: int) -> str:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return f"slice({values}, greatest(size({values}) - {count}, 0) + 1, {count})"


def array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (so_far, value) -> so_far + value)"


def array_mean(values: str) -> str:
    return f"try_divide({array_sum(values)}, size({values}))"


def array_std(values: str) -> str:
    """Return the sample standard deviation, or null for fewer than two values.

    Welford's algorithm gives exactly 0 for constant input, where any floating-point error would be rounded up to a
    whole unit of stock.
    """
    return f"""aggregate(
        {values},
        named_struct('n', 0D, 'mean', 0D, 'squares', 0D),
        (seen, value) -> named_struct(
            'n', seen.n + 1,
            'mean', seen.mean + (value - seen.mean) / (seen.n + 1),
            'squares', seen.squares + (value - seen.mean) * seen.n / (seen.n + 1) * (value - seen.mean)),
        seen -> IF(seen.n > 1, sqrt(seen.squares / (seen.n - 1)), NULL))"""


def repeat_to_length(values: str, length: str) -> str:
    """Repeat a non-empty array cyclically until it has ``length`` elements."""
    return f"slice(flatten(array_repeat({values}, int(ceil({length} / size({values}))))), 1, {length})"
