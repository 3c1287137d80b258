"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in SQL functions only.

Every run of ``gram`` tokens gets a rolling hash, and of every ``window`` consecutive hashes the smallest is kept,
the rightmost one if several tie. Two texts that share ``gram + window - 1`` consecutive tokens are therefore certain
to share a kept hash, and its positions say where. All of it happens within a row, so nothing is shuffled.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    array_union,
    coalesce,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from millwright.functions.columns import ColumnOrName, as_column
from millwright.llm.frames import let, text_of

# Patterns of the gaps between tokens. Characters suit scripts that do not separate their words.
WORD_SEPARATOR = r"\s+"
CHARACTER_SEPARATOR = ""

# A fold copies its result at every step, so the rolling starts afresh after this many hashes.
_ROLLS_PER_START = 16


@dataclass(frozen=True)
class Winnowing:
    """The tokens per hash, the hashes per window, and the pattern that separates the lower-cased tokens."""

    gram: int = 5
    window: int = 4
    separator: str = WORD_SEPARATOR

    def __post_init__(self):
        if self.gram < 1 or self.window < 1:
            raise ValueError("gram and window must be at least 1")

    @property
    def guaranteed_match(self) -> int:
        """The number of consecutive shared tokens that always gives a shared hash."""
        return self.gram + self.window - 1

    def fingerprint(self, text: ColumnOrName) -> Column:
        """The kept hashes in text order, as ``array<struct<position, hash>>``; positions count tokens from 0.

        A text with too few tokens for one gram, or too few grams for one window, counts as one of either. A null
        text or one without tokens has an empty fingerprint.
        """
        tokens = array_remove(split(lower(text_of(text)), self.separator), "")
        hashed = transform(tokens, lambda token: xxhash64(token))
        kept = let(
            hashed,
            lambda tokens: when(
                size(tokens) > 0, let(self._gram_hashes(tokens), self._winnow)
            ),
        )
        return coalesce(kept, array())

    def _gram_hashes(self, tokens: Column) -> Column:
        """Cyclic polynomial hashes: each follows from the one before by taking one token out and one in."""
        last = greatest(size(tokens) - self.gram, lit(0))

        def roll(hashes: Column, start: Column) -> Column:
            carried = _rotate_left(element_at(hashes, -1), 1).bitwiseXOR(
                _rotate_left(tokens[start - 1], self.gram)
            )
            return array_append(
                hashes, carried.bitwiseXOR(tokens[start + (self.gram - 1)])
            )

        def stretch(start: Column) -> Column:
            members = [
                coalesce(get(tokens, start + step), lit(0)) for step in range(self.gram)
            ]
            first = reduce(
                Column.bitwiseXOR,
                [
                    _rotate_left(token, age)
                    for age, token in enumerate(reversed(members))
                ],
            )
            starts = sequence(start, least(start + _ROLLS_PER_START, last))
            return aggregate(F.slice(starts, 2, _ROLLS_PER_START), array(first), roll)

        return flatten(
            transform(sequence(lit(0), last, lit(_ROLLS_PER_START + 1)), stretch)
        )

    def _winnow(self, hashes: Column) -> Column:
        count = size(hashes)

        def rightmost_minima(backwards: Column) -> Column:
            def position(start: Column) -> Column:
                window = F.slice(backwards, start, self.window)
                return (
                    count
                    + 1
                    - start
                    - array_position(window, array_min(window)).cast("int")
                )

            return transform(
                sequence(greatest(count - (self.window - 1), lit(1)), lit(1)), position
            )

        positions = array_distinct(let(reverse(hashes), rightmost_minima))
        return transform(
            positions, lambda at: struct(at.alias("position"), hashes[at].alias("hash"))
        )


def fingerprint_documents(
    documents: DataFrame, scheme: Winnowing = Winnowing(), text_column: str = "text"
) -> DataFrame:
    """Add the column ``fingerprint``, as ``Winnowing.fingerprint`` describes it, in place of any of that name.

    It depends on the text alone: repeated rows stay, equal texts get equal fingerprints, null and empty texts an
    empty one, and the work is linear in a text's length. An empty table stays empty.
    """
    return documents.withColumn("fingerprint", scheme.fingerprint(text_column))


def jaccard_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """The Jaccard similarity of the hashes in two fingerprints. Two empty fingerprints are alike: 1."""
    ours = as_column(first)["hash"]
    theirs = as_column(second)["hash"]
    share = try_divide(
        size(array_intersect(ours, theirs)), size(array_union(ours, theirs))
    )
    return coalesce(share, lit(1.0))


def _rotate_left(value: Column, bits: int) -> Column:
    bits %= 64
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
