"""Order MinHash (Marçais et al., 2019): locality-sensitive text fingerprints for edit distance.

Standard MinHash treats a text as a set, so it ignores reordered or repeated passages. Here each word k-mer is
tagged with its occurrence number, so repeats affect the result. Each signature entry selects the few smallest
tagged k-mers under its own permutation, restores their text order, and hashes the resulting tuple.

Everything is a per-row column expression, with no Python on executors and no shuffle. Sorting once per entry
would be slow, so all entries share one hash function and each starts at a different point on the hash ring.
Each rotation gives an ordering as random as the hash itself.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    call_function,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

# Tokenize on whitespace. From the CJK blocks onward, where words aren't space-delimited, each character is a word.
_WORD_PATTERN = r"[^\s\x{2E80}-\x{10FFFF}]+|\S"
_ENTRY_DIGITS = 8
_POSITION_BITS = 32


def order_minhash(
    text: Column | str, k: int = 2, selected: int = 2, entries: int = 64
) -> Column:
    """Fingerprint a text as ``entries`` hashes of ``selected`` k-mers of ``k`` words, eight hex digits each.

    The full text is used, and identical texts have identical fingerprints. A text with fewer than ``k`` words
    forms a single k-mer, so null, empty and blank texts share a fingerprint. The expression depends only on the
    text, so other columns, duplicate rows and null ids have no effect.
    """
    words = regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)

    def build_signature(kmers: Column) -> Column:
        hash_ring = sort_array(
            let(
                sort_array(transform(kmers, _pack_hash_position)),
                _rehash_with_occurrence,
            )
        )
        return let(
            hash_ring,
            lambda hash_ring: _build_signature_entries(
                kmers, hash_ring, selected, entries
            ),
        )

    return lower(
        array_join(
            let(let(words, lambda words: _kmer_hashes(words, k)), build_signature), ""
        )
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching entries in two fingerprints, from 0 to 1, or null if either is null."""

    def compute_similarity(pair: Column) -> Column:
        entry_bytes = _ENTRY_DIGITS // 2
        starts = sequence(lit(1), length(pair[0]), lit(entry_bytes))
        matches = F.filter(
            starts,
            lambda pos: substring(pair[0], pos, entry_bytes)
            == substring(pair[1], pos, entry_bytes),
        )
        return when(pair[1].isNotNull(), array_size(matches) / array_size(starts))

    return let(array(unhex(left), unhex(right)), compute_similarity)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, limit: Column) -> Column:
    """Count the elements of a sorted array that are less than ``limit``, using binary search."""

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < limit, candidate).otherwise(acc)

    highest_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), search_step)


def _kmer_hashes(words: Column, k: int) -> Column:
    starts = sequence(lit(0), greatest(size(words) - k, lit(0)))
    return transform(
        starts,
        lambda start: F.hash(*(get(words, start + offset) for offset in range(k))),
    )


def _pack_hash_position(value: Column, position: Column) -> Column:
    """Pack a 32-bit hash (high bits) and a position (low bits) into a bigint, which sorts much faster than a struct."""
    return shiftleft(value.cast("bigint"), _POSITION_BITS).bitwiseOR(position)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND((1 << _POSITION_BITS) - 1)


def _rehash_with_occurrence(by_kmer: Column) -> Column:
    """Rehash each k-mer in a sorted array of packed values with its occurrence number."""

    def get_kmer(index: Column) -> Column:
        return shiftright(get(by_kmer, index), _POSITION_BITS)

    def rehash(packed: Column, index: Column) -> Column:
        kmer = shiftright(packed, _POSITION_BITS)
        occurrence = index - count_below(by_kmer, shiftleft(kmer, _POSITION_BITS))
        return _pack_hash_position(
            F.hash(kmer, when(get_kmer(index - 1) == kmer, occurrence).otherwise(0)),
            _unpack_position(packed),
        )

    return transform(by_kmer, rehash)


def _build_signature_entries(
    kmers: Column, hash_ring: Column, selected: int, entries: int
) -> Column:
    """For evenly spaced points on the hash ring, take the next ``selected`` k-mers and hash them in text order."""

    def build_entry(start_index: Column) -> Column:
        positions = [
            _unpack_position(get(hash_ring, (start_index + rank) % size(hash_ring)))
            for rank in range(selected)
        ]
        in_text_order = transform(
            sort_array(array(*positions)), lambda pos: get(kmers, pos.cast("int"))
        )
        return lpad(
            F.hex(shiftrightunsigned(xxhash64(in_text_order), _POSITION_BITS)),
            _ENTRY_DIGITS,
            "0",
        )

    points = array(
        *(
            lit(entry * 2**64 // entries - 2**63).cast("bigint")
            for entry in range(entries)
        )
    )
    return transform(
        transform(points, lambda point: count_below(hash_ring, point)), build_entry
    )
