"""Tests in built-in functions that rule out most poor pairs before they get a token-set score.

None ever rules out a pair that reaches the threshold. All rest on a text's *spelling*: its
distinct words, joined by spaces. The score compares rearrangements of two spellings, and letters,
lengths and pairs of neighbouring letters don't depend on the order of the words.

Texts, sketches and lengths are given as column names, or as any SQL expressions.
"""

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    concat,
    expr,
    instr,
    least,
    length,
    lit,
    pmod,
    split,
    struct,
    transform,
)

from leadloom.functions.text import words

_ALPHABET = f" _{digits}{ascii_lowercase}"

# A sketch has one bit per letter for each of these, set if the spelling has the letter that often.
_LETTER_COUNT_FIELDS = ("once", "twice", "thrice")


def build_letter_sketch(text: str) -> Column:
    """What :func:`score_ceiling` needs of a text: its ``words``, ``length`` and ``letters``."""
    return transform(array(words(text)), _build_sketch)[0]


def score_upper_bound(left: str, right: str) -> Column:
    """A number that the score of two sketched texts does not exceed.

    The comparison with the shared words is exact. In the other one, a common subsequence must
    leave out every letter that one spelling has more often than the other.
    """
    shared = f"length(array_join(array_intersect({left}.words, {right}.words), ' '))"
    against_shared = (
        f"{shared} / greatest({shared} + least({left}.length, {right}.length), 1)"
    )
    against_other = _max_match_ratio(left, right)
    return expr(f"floor(200 * greatest({against_shared}, {against_other}) + 0.501D)")


def build_bit_sketch(text: str, threshold: int) -> Column:
    """What :func:`may_reach` needs of a text: a :func:`letter_sketch` with its words as bits.

    Its ``vital`` words are so long that the others fall short of the threshold against the whole.
    """
    similarity = _min_similarity(threshold)
    spare = 1 - similarity / (2 - similarity)

    def mark(bits: Column, word: Column) -> Column:
        for seed in (0, 1):
            place = pmod(F.hash(word, lit(seed)), lit(64))
            bits = bits.bitwiseOR(call_function("shiftleft", expr("1L"), place))
        return bits

    def fold(sketch: Column) -> Column:
        vital = F.filter(
            sketch["words"], lambda w: length(w) + 1 > spare * sketch["length"]
        )
        return struct(
            *(sketch[name].alias(name) for name in ("length", "letters")),
            aggregate(sketch["words"], expr("0L"), mark).alias("words"),
            aggregate(vital, expr("0L"), mark).alias("vital"),
        )

    return transform(array(build_letter_sketch(text)), fold)[0]


def may_reach_threshold(left: str, right: str, threshold: int) -> Column:
    """Whether two texts may score the threshold of their :func:`bit_sketch`.

    It lets a few more pairs through than :func:`score_ceiling`, but compares only numbers.
    """
    return expr(
        f"({left}.vital & ~{right}.words) = 0 OR ({right}.vital & ~{left}.words) = 0"
        f" OR 2 * {_max_match_ratio(left, right)} >= {_min_similarity(threshold)}D"
    )


def pad_normalized_text(text: str) -> Column:
    """A text's spelling between two spaces, so that each word has a space on either side."""
    return concat(lit(" "), array_join(words(text), " "), lit(" "))


def bigram_at(padded: str, place: str) -> Column:
    """The two letters at a place of a :func:`padded_spelling`, counted from 1, as one number."""
    first, second = (f"ascii(substr({padded}, {place} + {step}, 1))" for step in (0, 1))
    return expr(f"128 * {first} + {second}")


def can_use_bigram_filter(threshold: int) -> bool:
    """Whether a threshold is high enough that all pairs which reach it share a bigram."""
    return 3 * _min_similarity(threshold) >= 2


def min_shared_bigrams(left_length: str, right_length: str, threshold: int) -> Column:
    """How many bigrams two padded spellings share at least, if they score ``threshold``.

    The lengths are those without the padding. A common subsequence of ``n`` letters has ``n + 1``
    bigrams, and each other letter of either spelling breaks up at most one. Shared words of ``n``
    letters and spaces have all their ``n + 1``.
    """
    similarity = _min_similarity(threshold)
    through_letters = (1.5 * similarity - 1) * expr(f"{left_length} + {right_length}")
    through_words = (
        similarity / (2 - similarity) * expr(f"least({left_length}, {right_length})")
    )
    return 1 + least(through_letters, through_words)


def _min_similarity(threshold: int) -> float:
    """Just under the lowest similarity that can be rounded to a threshold."""
    return (threshold - 0.501) / 100


def _max_match_ratio(left: str, right: str) -> str:
    """The most letters that a common subsequence can have, as a share of both lengths."""

    def matchable(own: str, other: str) -> str:
        surplus = (
            f"bit_count({own}.letters.{n} & ~{other}.letters.{n})"
            for n in _LETTER_COUNT_FIELDS
        )
        return f"{own}.length - {' - '.join(surplus)}"

    return (
        f"least({matchable(left, right)}, {matchable(right, left)})"
        f" / greatest({left}.length + {right}.length, 1)"
    )


def _build_sketch(distinct_words: Column) -> Column:
    def count(seen: Column, letter: Column) -> Column:
        bit = call_function("shiftleft", expr("1L"), instr(lit(_ALPHABET), letter))
        earned = [
            bit,
            *(bit.bitwiseAND(seen[name]) for name in _LETTER_COUNT_FIELDS[:-1]),
        ]
        tallies = zip(_LETTER_COUNT_FIELDS, earned, strict=True)
        return struct(
            *(seen[name].bitwiseOR(bits).alias(name) for name, bits in tallies)
        )

    spelling = array_join(distinct_words, " ")
    nothing = expr(
        f"struct({', '.join(f'0L AS {name}' for name in _LETTER_COUNT_FIELDS)})"
    )
    letters = aggregate(array_remove(split(spelling, ""), ""), nothing, count)
    return struct(
        distinct_words.alias("words"),
        length(spelling).alias("length"),
        letters.alias("letters"),
    )
