"""Keyed permutation of mixed-radix numbers, using an alternating Feistel network built from column expressions.

A value is an array of symbols, each less than its own radix. The even and odd positions form the two halves.
Each round shifts one half by amounts derived with SHA-256 from the key, the round number and the other half.
Every round is invertible, so the cipher is a format-preserving bijection.
"""

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    conv,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    transform,
    when,
)

from creditlake.llm.rows import let

ROUNDS = 10


class FeistelCipher:
    """Format-preserving cipher with a key derived from `secret` and `purpose`. Set `inverse` to decrypt."""

    def __init__(self, secret: str, purpose: str, inverse: bool = False):
        if not secret:
            raise ValueError("pseudonyms need a secret")
        self._key = hmac.new(
            secret.encode(), purpose.encode(), hashlib.sha256
        ).hexdigest()
        self._inverse = inverse

    def permute(self, symbols: Column, radices: Column) -> Column:
        """Apply the cipher to an array of at least two symbols, returning an array of longs with the same radices."""
        first, last = (ROUNDS - 1, 0) if self._inverse else (0, ROUNDS - 1)
        rounds = sequence(lit(first), lit(last))
        initial = symbols.cast("array<long>")
        return let(
            radices,
            lambda bound: aggregate(
                rounds, initial, lambda acc, n: self._round(acc, n, bound)
            ),
        )

    def _round(self, symbols: Column, round_number: Column, radices: Column) -> Column:
        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            digest = sha2(concat(seed, index.cast("string")), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = pmod(
                symbol - shift if self._inverse else symbol + shift, radices[index]
            )
            return when((index + round_number) % 2 == 0, shifted).otherwise(symbol)

        unchanged_half = F.filter(
            symbols, lambda _, index: (index + round_number) % 2 == 1
        )
        context = (
            part.cast("string") for part in (round_number, radices, unchanged_half)
        )
        seed = sha2(concat_ws("|", lit(self._key), *context), 256)
        return let(
            seed,
            lambda bound: transform(
                symbols, lambda symbol, index: shift_symbol(bound, symbol, index)
            ),
        )
