"""Order MinHash signatures (Marçais et al., 2019), using only Spark's built-in functions.

The k-mers of a text are its k-word shingles, each labeled with its occurrence number. Each
signature element selects the few k-mers with the smallest hashes, sorts them by text position and
hashes the resulting tuple. Unlike plain MinHash, the signature changes when passages are moved or
repeated, so it is sensitive to edit distance.

Instead of hashing every k-mer once per element, a hash assigns each k-mer to one element's bin
(Dahlgaard et al., 2017). Short texts are hashed over several rounds so that every bin has enough
candidates. Earlier rounds always take priority, so texts of different lengths remain comparable.

Spark evaluates lambdas in interpreted mode, where bitwise operators are much cheaper than addition.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.llm.frames import (
    count_below,
    indices,
    long_array,
    or_empty,
    search_steps,
    shift_left,
    restore_input_columns,
    with_columns_evaluated_once,
    prefix_input_columns,
)

# Each draw is packed into a positive long. From high to low bits: element, round, hash, k-mer index.
_ELEMENT_SHIFT, _TURN_SHIFT = 55, 43
_MAX_ELEMENTS = 2 ** (63 - _ELEMENT_SHIFT)
_MAX_TUPLE_SIZE = 4
_DRAWS_PER_PICK = 4
# Thai, Lao, kana and Han are written without spaces, so each character is tokenized as a word.
_UNSPACED = r"[\u0e00-\u0eff\u3040-\u9fff]"


@dataclass(frozen=True)
class OrderMinHash:
    """Computes signatures of `n_elements` hashes, each over `tuple_size` k-mers of `k` words."""

    k: int = 5
    tuple_size: int = 2
    n_elements: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.n_elements <= _MAX_ELEMENTS
            and 0 < self.tuple_size <= _MAX_TUPLE_SIZE
        ):
            raise ValueError(
                f"at most {_MAX_ELEMENTS} tuples of {_MAX_TUPLE_SIZE} k-mers fit"
            )
        if self.n_elements.bit_count() != 1:
            raise ValueError("the number of elements must be a power of two")

    def with_signature(
        self, docs: DataFrame, input_col: str = "text", output_col: str = "signature"
    ) -> DataFrame:
        """Add the signature of each full text as an integer array column, without a shuffle.

        Identical texts have identical signatures. A text with fewer than `k` words is treated as
        a single k-mer, so null, empty and blank texts share one signature. Runs in O(n log n) for
        n words. Other columns are preserved, and empty input produces empty output.
        """
        df = prefix_input_columns(docs, or_empty(input_col).alias("text"))
        spaced = F.regexp_replace(
            F.regexp_replace("text", _UNSPACED, " $0 "), r"[\t-\r]", " "
        )
        df = with_columns_evaluated_once(
            df, words=F.array_remove(F.split(spaced, " "), "")
        )
        df = _with_numbered_kmers(df, self.k)
        df = with_columns_evaluated_once(
            df, draws=self._draws(), steps=search_steps(F.size("draws"))
        )
        df = with_columns_evaluated_once(df, signature=self._hash_tuples())
        return restore_input_columns(df, **{output_col: F.col("signature")})

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two signatures, from 0 to 1.

        This is the fraction of matching elements raised to the power `1 / tuple_size`. For texts
        in the same order, it estimates the Jaccard similarity of the k-mers. Reordering lowers it.
        """
        matches = F.zip_with(left, right, lambda x, y: x == y)
        return F.pow(
            F.size(F.array_remove(matches, False)) / self.n_elements,
            1 / self.tuple_size,
        )

    def _draws(self) -> Column:
        min_draws = _DRAWS_PER_PICK * self.tuple_size * self.n_elements
        rounds = indices(F.ceil(min_draws / F.size("labels")).cast("int")).cast(
            "array<long>"
        )
        hash_mask = (self.n_elements - 1 << _ELEMENT_SHIFT) + 2**_TURN_SHIFT - 1

        def build_round_draws(round_prefix: Column, mask: Column) -> Column:
            def pack_draw(label: Column, index: Column) -> Column:
                hashed = F.xxhash64(label.bitwiseXOR(round_prefix)).bitwiseAND(mask)
                return _as_non_nullable(hashed.bitwiseOR(round_prefix).bitwiseOR(index))

            return F.transform("labels", pack_draw)

        round_prefixes = F.transform(
            rounds, lambda round_id: F.shiftleft(round_id, _TURN_SHIFT)
        )
        masks = F.transform(rounds, lambda _: hash_mask - F.col("index_mask"))
        return F.sort_array(
            F.flatten(F.zip_with(round_prefixes, masks, build_round_draws))
        )

    def _hash_tuples(self) -> Column:
        draws = F.col("draws")

        def lookup_kmer(draw: Column) -> Column:
            index = _unpack_index(draw)
            label = F.col("labels")[index].alias("label")
            return F.struct(_unpack_index(F.col("places")[index]), label)

        def get_smallest_draws(bound: Column) -> Column:
            # Densification: in the rare case that a bin is empty, use the next non-empty bin.
            start = count_below(draws, bound, F.col("steps")) % F.size(draws)
            return F.slice(draws, start + 1, self.tuple_size)

        def hash_tuple(smallest: Column, element: Column) -> Column:
            selected = F.filter(
                smallest, lambda x: x.bitwiseXOR(smallest[0]) < 2**_ELEMENT_SHIFT
            )
            return F.hash(
                element, F.sort_array(F.transform(selected, lookup_kmer))["label"]
            )

        bounds = long_array(
            element << _ELEMENT_SHIFT for element in range(self.n_elements)
        )
        return F.transform(F.transform(bounds, get_smallest_draws), hash_tuple)


def as_hex(signature: Column | str) -> Column:
    """Format a signature as a string with eight lowercase hex digits per element."""

    def format_element(value: Column) -> Column:
        return F.lpad(F.hex(value.cast("long").bitwiseAND(2**32 - 1)), 8, "0")

    return F.lower(F.array_join(F.transform(signature, format_element), ""))


def _with_numbered_kmers(df: DataFrame, k: int) -> DataFrame:
    """Add `labels` (k-mer hashes combined with occurrence numbers) and `places` (text positions).

    If a text has duplicate k-mers, they are sorted into runs and numbered within each run.
    """
    kmers = F.col("kmers")
    positions = F.col("places")
    mask = F.col("index_mask")

    def label_kmer(prev: Column, i: Column) -> Column:
        is_repeat = positions[i].bitwiseOR(mask) == prev.bitwiseOR(mask)
        run_start = count_below(
            positions, prev.bitwiseAND(F.bitwise_not(mask)), F.col("steps")
        )
        return kmers[_unpack_index(positions[i])].bitwiseXOR(
            F.when(is_repeat, i - run_start).otherwise(0)
        )

    previous = F.slice(F.array_prepend(positions, None), 1, F.size(positions))
    words = F.when(F.size("words") > 0, F.col("words")).otherwise(F.lit([""]))
    n_kmers = F.greatest(F.size("hashes") - (k - 1), F.lit(1))
    shifted = [F.slice("hashes", offset + 1, n_kmers) for offset in range(k)]
    index_bits = F.floor(F.log2(F.size(kmers))).cast("int") + 1
    packed = F.transform(
        kmers, lambda kmer, i: _as_non_nullable(kmer.bitwiseOR(mask) - mask + i)
    )
    return with_columns_evaluated_once(
        df,
        hashes=F.transform(words.cast("array<binary>"), lambda word: F.xxhash64(word)),
        kmers=F.transform(F.arrays_zip(*shifted), lambda kmer: F.xxhash64(kmer)),
        repeats=F.size(F.array_distinct(kmers)) < F.size(kmers),
        index_mask=shift_left(F.lit(1).cast("long"), index_bits) - 1,
        places=F.when(F.col("repeats"), F.sort_array(packed)).otherwise(
            indices(F.size(kmers))
        ),
        steps=search_steps(F.size(kmers)),
        labels=F.when(F.col("repeats"), F.transform(previous, label_kmer)).otherwise(
            kmers
        ),
    )


def _as_non_nullable(value: Column) -> Column:
    """Coalesce nulls to 0, since Spark sorts arrays of non-nullable elements much faster."""
    return F.coalesce(value, F.lit(0))


def _unpack_index(packed: Column) -> Column:
    return packed.bitwiseAND(F.col("index_mask")).cast("int")
