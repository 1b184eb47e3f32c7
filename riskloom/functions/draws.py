"""Deterministic random values derived only from a seed, a salt and a row key.

Unlike ``rand(seed)``, they do not depend on row order or partitioning, so a task that is
retried after executor loss produces the same values. Different salts give
independent draws.
"""

from __future__ import annotations

from riskloom.functions.sql import literal

DEFAULT_SEED = 42


def random_key(key: str, salt: str, seed: int = DEFAULT_SEED) -> str:
    """Return SQL for a random 64-bit integer. The hash is one-to-one on integers, so unique keys never collide."""
    return f"xxhash64({literal(f'{salt}:{seed}')}, bigint({key}))"


def random_index(key: str, size: int, salt: str, seed: int = DEFAULT_SEED) -> str:
    """Return SQL for a uniform integer from 0 to ``size - 1``."""
    return f"pmod({random_key(key, salt, seed)}, {size})"


def random_fraction(key: str, salt: str, seed: int = DEFAULT_SEED) -> str:
    """Return SQL for a uniform double in [0, 1)."""
    return (
        f"(shiftrightunsigned({random_key(key, salt, seed)}, 11) / {literal(2.0**53)})"
    )
