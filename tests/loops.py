"""Sequential reference implementations of the order-dependent rules, used to compute expected test results."""

from collections.abc import Iterator, Sequence


def reference_ewma(
    values: Sequence[float], alpha: float = 0.05, beta: float = 0.1
) -> Iterator[tuple[float, float]]:
    """Yield the exponentially weighted mean and variance after each value."""
    mean, variance = values[0], 0.0
    for value in values:
        mean, variance = mean + alpha * (value - mean), variance + beta * (
            (value - mean) ** 2 - variance
        )
        yield mean, variance


def reference_throttle(timestamps: Sequence[int], cooldown_ms: int) -> list[bool]:
    """Return whether each timestamp is at least `cooldown_ms` after the last accepted one. Input must be sorted."""
    accepted, cooldown_end = [], min(timestamps)
    for timestamp in timestamps:
        accepted.append(timestamp >= cooldown_end)
        cooldown_end = timestamp + cooldown_ms if accepted[-1] else cooldown_end
    return accepted
